"""Validate cached segment metadata against downloaded snapshots and rebuild it."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnull,
    max_by,
    min_by,
    struct,
    to_date,
    when,
    year,
)

from milepost.functions.values import finite_or_null
from milepost.model import SNAPSHOT_KEY, STATE_YEAR
from milepost.operators.execution import materialize
from milepost.operators.geography import attach_counties, attach_geography
from milepost.operators.ordering import BLOCK_COLUMN, add_running_maxima
from milepost.operators.row_changes import checksum_snapshots
from milepost.operators.shapes import compute_shape_bounds
from milepost.operators.stack import SnapshotStack

# Columns copied from a download into the cache.
COPIED_COLUMNS = ["road", "direction", "county", "miles", "f_system", "aadt"]
_SEGMENT_KEY = [*STATE_YEAR, "tmc"]


def attach_base_tables(cached: DataFrame, downloads: DataFrame) -> DataFrame:
    """As-of join each cached snapshot to the latest download for its state and year.

    Adds ``base_id`` and ``base_table``. Both inputs are unioned into one timeline and the latest
    download is forward-filled, which avoids comparing every pair of snapshots in a chain.
    """
    timeline_key = [*STATE_YEAR, "stamp_time"]
    timeline = (
        downloads.selectExpr(
            *timeline_key, "struct(stamp_time, snapshot_id, table_name) AS download"
        )
        .unionByName(
            cached.select(*timeline_key, "snapshot_id"), allowMissingColumns=True
        )
        .filter("stamp_time IS NOT NULL")
        .withColumn(BLOCK_COLUMN, to_date("stamp_time"))
    )
    # Download rows have a null snapshot_id here, so they sort first when timestamps tie.
    order_by = ["stamp_time", "snapshot_id"]
    forward_filled = add_running_maxima(
        timeline, STATE_YEAR, order_by, {"base": "download"}
    )
    base_tables = forward_filled.selectExpr(
        "snapshot_id", "base.snapshot_id AS base_id", "base.table_name AS base_table"
    )
    return cached.join(base_tables, "snapshot_id", "left")


def reconcile_with_downloads(
    cache: SnapshotStack, downloads: SnapshotStack
) -> DataFrame:
    """Count matching and mismatched segments between each cached snapshot and its base download.

    Each base is read once, however many cached snapshots reference it. The number of segments
    found only in the base is derived from its total segment count.
    """
    snapshots = materialize(attach_base_tables(cache.snapshots, downloads.snapshots))
    with_base = snapshots.filter("base_id IS NOT NULL")
    base_tables = with_base.selectExpr(
        "base_id", "state", "base_table AS table_name"
    ).distinct()
    copied_values = struct(*COPIED_COLUMNS)

    cached_segments = cache.segments_of(
        with_base, COPIED_COLUMNS, by=["snapshot_id", "base_id"]
    )
    base_segments = downloads.segments_of(base_tables, COPIED_COLUMNS, by=["base_id"])
    base_segments = materialize(
        base_segments.select("tmc", "base_id", copied_values.alias("base"))
    )
    match_counts = (
        cached_segments.join(base_segments, ["tmc", "base_id"], "left")
        .groupBy("snapshot_id")
        .agg(
            count_if(isnull("base")).alias("n_only_metadata"),
            count_if(copied_values != col("base")).alias("n_differing"),
            count_if(copied_values == col("base")).alias("n_equal"),
        )
    )
    base_counts = base_segments.groupBy("base_id").agg(count("*").alias("n_base"))
    count_columns = ["n_only_metadata", "n_only_base", "n_differing", "n_equal"]
    return (
        snapshots.join(match_counts, "snapshot_id", "left")
        .join(base_counts, "base_id", "left")
        .fillna(0)
        .withColumn("n_only_base", expr("n_base - n_differing - n_equal"))
        .selectExpr(
            *SNAPSHOT_KEY,
            "base_table",
            *(
                f"IF(base_table IS NULL, NULL, {name}) AS {name}"
                for name in count_columns
            ),
        )
    )


def with_checksums(downloads: SnapshotStack) -> SnapshotStack:
    """Return the stack with a materialized ``checksum`` for each snapshot."""
    return replace(downloads, snapshots=materialize(checksum_snapshots(downloads)))


def find_stale_caches(cached: DataFrame, downloads: SnapshotStack) -> DataFrame:
    """Report the data changes in each download chain since its latest cached snapshot.

    ``downloads`` must be the output of ``with_checksums``.
    """
    latest_cached = (
        cached.filter("stamp_time IS NOT NULL")
        .groupBy(*STATE_YEAR)
        .agg(
            max_by("table_name", "stamp_time").alias("metadata_table"),
            F.max("stamp_time").alias("cached_at"),
        )
    )
    snapshots = downloads.snapshots
    previous = snapshots.selectExpr(
        "snapshot_id + 1 AS snapshot_id", "checksum AS prev_checksum"
    )
    is_missed = expr("""
        (chain_position = 0 OR NOT checksum <=> prev_checksum)
        AND stamp_time IS NOT NULL AND (cached_at IS NULL OR stamp_time > cached_at)""")
    status_sql = """CASE WHEN metadata_table IS NULL THEN 'MISSING'
                     WHEN n_missed > 0 THEN 'STALE' ELSE 'CURRENT' END"""
    return (
        downloads.attach(snapshots, latest_cached, STATE_YEAR, "left")
        .join(previous, "snapshot_id", "left")
        .groupBy(*STATE_YEAR, "metadata_table")
        .agg(
            count_if(is_missed).alias("n_missed"),
            min_by("table_name", when(is_missed, col("snapshot_id"))).alias(
                "first_missed"
            ),
        )
        .withColumn("status", expr(status_sql))
    )


def build_metadata(
    downloads: SnapshotStack,
    shapes: DataFrame,
    readings: DataFrame,
    geography: DataFrame,
) -> DataFrame:
    """Enrich the latest segments with geography codes, average speed and a bounding box.

    Readings and shapes are aggregated to one row per segment before the joins. This prevents
    join fan-out and avoids skew from segments with many readings.
    """
    speed_stats = (
        readings.filter(finite_or_null("speed") > 0)
        .dropna(subset=["state", "tmc", "measured_at"])
        .distinct()
        .groupBy("state", year("measured_at").alias("data_year"), "tmc")
        .agg(count("*").alias("n_readings"), avg("speed").alias("avg_speed"))
    )
    bbox_sql = "array(min(west), min(south), max(east), max(north))"
    bounding_boxes = (
        compute_shape_bounds(shapes.dropna(subset=_SEGMENT_KEY))
        .groupBy(*_SEGMENT_KEY)
        .agg(expr(f"IF(sum(n_positions) > 0, {bbox_sql}, NULL) AS bounding_box"))
    )
    segments = attach_counties(downloads.latest_segments(COPIED_COLUMNS), geography)
    return (
        attach_geography(segments, geography)
        .join(speed_stats, _SEGMENT_KEY, "left")
        .join(bounding_boxes, _SEGMENT_KEY, "left")
        .selectExpr(
            *_SEGMENT_KEY,
            *COPIED_COLUMNS,
            "geography_version AS state_code",
            "county_code",
            "coalesce(n_readings, 0) AS n_readings",
            "avg_speed",
            "bounding_box",
        )
    )
