"""Build segment change feeds, history, a master table and networks from full downloads."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from milepost.model import STATE_YEAR
from milepost.operators import master, network, segment_changes
from milepost.operators.chains import get_snapshots_as_of
from milepost.sources.lake import Lake
from milepost.sources.store import TableStore

__all__ = [
    "column_change_counts",
    "merge_current_segments",
    "network_components",
    "segment_change_feed",
    "segment_history",
    "segment_lineage",
    "segments_as_of",
    "year_over_year_segments",
]

CHANGE_FEED = "segment_change_feed"
HISTORY = "segment_history"
MASTER = "current_segments"
MERGED_SNAPSHOTS = "merged_snapshots"


def segment_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a CDC feed of INSERT, UPDATE and DELETE events per segment from the downloads.

    The stored feed also includes each segment's ``old_content`` and ``new_content``.
    """
    feed_df = segment_changes.build_change_feed(
        Lake(spark, data_dir).downloads(with_columns=True)
    )
    stored_df = TableStore(spark, output_dir).publish(CHANGE_FEED, feed_df)
    return stored_df.drop("old_content", "new_content")


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which segment attributes change most often within a year, and which revert."""
    return segment_changes.column_change_counts(
        Lake(spark, data_dir).downloads(with_columns=True)
    )


def segment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a segment was unchanged.

    The stored table has all content columns; only the main ones are returned.
    """
    history_df = segment_changes.segment_history(Lake(spark, data_dir).downloads())
    stored_df = TableStore(spark, output_dir).publish(HISTORY, history_df)
    period_columns = [*STATE_YEAR, "tmc", "from_stamp", "to_stamp", "n_snapshots"]
    return stored_df.select(*period_columns, "road", "miles", "lanes", "aadt")


def segments_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.datetime = datetime.datetime(2021, 7, 1),
) -> DataFrame:
    """Return the segment rows for all states and years as of a given point in time."""
    stack = Lake(spark, data_dir).downloads()
    segments_df = stack.rows_of(
        get_snapshots_as_of(stack.snapshots, as_of), ["data_year"]
    )
    return segments_df.select(*STATE_YEAR, "table_name", *stack.content)


def merge_current_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new downloads into the master table and mark removed segments as inactive.

    The store tracks merged snapshots, so each run reads rows only from unprocessed ones.
    The stored table has all content columns; only the main ones are returned.
    """
    stack = Lake(spark, data_dir).downloads()
    store = TableStore(spark, output_dir)
    if store.has(MASTER):
        segments_df, merged_snapshots_df = master.merge_into_master(
            store.read(MASTER), store.read(MERGED_SNAPSHOTS), stack
        )
    else:
        segments_df, merged_snapshots_df = master.build_master(stack)
    with store.commit() as change:
        change.replace(MERGED_SNAPSHOTS, merged_snapshots_df)
        stored_df = change.replace(MASTER, segments_df)
    return stored_df.selectExpr(
        "state",
        "tmc",
        "first_seen.table_name AS first_table",
        "last_seen.table_name AS last_table",
        "n_snapshots",
        "road",
        "county",
        "miles",
        "aadt",
        "is_active",
    )


def year_over_year_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each state's new, retired and resized segments year over year."""
    return segment_changes.compare_year_over_year(Lake(spark, data_dir).downloads())


def segment_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace road segment lineage through code and endpoint changes across all versions."""
    return network.segment_lineage(Lake(spark, data_dir).downloads())


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in each latest download; isolated ones may indicate gaps."""
    return network.network_components(Lake(spark, data_dir).downloads())
