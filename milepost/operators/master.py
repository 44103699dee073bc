"""Build and incrementally update a master table with one row per state and TMC code.

Each master row stores the sort keys of the first and last snapshots it appears in. Merging is
therefore a plain aggregation, and the result does not depend on how snapshots are batched across
runs or whether they arrive out of order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, broadcast, expr, struct

from milepost.operators.execution import materialize
from milepost.operators.stack import SnapshotStack

_SEGMENT_KEY = ["tmc", "state"]
_OCCURRENCE_COLUMNS = ["first_seen", "last_seen", "n_snapshots"]
_SNAPSHOT_VERSION_KEY = ["state", "data_year", "stamp"]
_LEDGER_COLUMNS = [*_SNAPSHOT_VERSION_KEY, "table_name"]


def build_master(stack: SnapshotStack) -> tuple[DataFrame, DataFrame]:
    """Build the master table and the ledger of processed snapshots from an entire stack."""
    ledger = stack.snapshots.select(*_LEDGER_COLUMNS)
    return _mark_active(_build_master_rows(stack, stack.snapshots), ledger), ledger


def merge_into_master(
    master: DataFrame, ledger: DataFrame, stack: SnapshotStack
) -> tuple[DataFrame, DataFrame]:
    """Merge snapshots not yet in the ledger and return the updated master table and ledger.

    A state is rebuilt if one of its previously merged tables turns out to be a duplicate.
    """
    canonical_tables = stack.snapshots.selectExpr(
        *_SNAPSHOT_VERSION_KEY, "table_name AS holder"
    )
    stale_states = (
        ledger.join(canonical_tables, _SNAPSHOT_VERSION_KEY)
        .filter("holder < table_name")
        .select("state")
    )
    stale_states = broadcast(stale_states.distinct())  # at most 676 states
    master, ledger = (
        table.join(stale_states, "state", "left_anti") for table in (master, ledger)
    )

    pending = materialize(
        stack.snapshots.join(ledger, _SNAPSHOT_VERSION_KEY, "left_anti")
    )
    stack = stack.narrowed_to(pending, with_predecessors=False)
    ledger = ledger.unionByName(pending.select(*_LEDGER_COLUMNS))
    # Allow for schema evolution: snapshots may have gained a column since the last merge.
    updates = _build_master_rows(stack, pending)
    merged = _merge_master_rows(
        master.drop("is_active").unionByName(updates, allowMissingColumns=True)
    )
    return _mark_active(merged, ledger), ledger


def _build_master_rows(stack: SnapshotStack, snapshots: DataFrame) -> DataFrame:
    """Build master rows from the given snapshots only.

    A distinct count of snapshots would require a second scan. Instead, each segment's rows are
    aggregated in buckets of 64 snapshots, with a bitmap recording which ones contain the segment.
    """
    df = stack.rows_of(snapshots).filter("tmc IS NOT NULL")
    buckets = df.groupBy(*_SEGMENT_KEY, expr("snapshot_id DIV 64")).agg(
        F.min(struct(expr("-snapshot_id AS age"), *stack.attributes)).alias("newest"),
        F.min("snapshot_id").alias("first_id"),
        expr("bit_or(shiftleft(1L, int(snapshot_id % 64))) AS sightings"),
    )
    summary = buckets.groupBy(*_SEGMENT_KEY).agg(
        F.min("newest").alias("newest"),
        F.min("first_id").alias("first_id"),
        expr("-min(newest.age) AS last_id"),
        F.sum(bit_count("sightings")).alias("n_snapshots"),
    )
    for prefix in ("first", "last"):
        sort_keys = snapshots.select("snapshot_id", _snapshot_sort_key()).toDF(
            f"{prefix}_id", f"{prefix}_seen"
        )
        summary = stack.attach(summary, sort_keys, [f"{prefix}_id"])
    return summary.select(*_SEGMENT_KEY, *_OCCURRENCE_COLUMNS, "newest.*").drop("age")


def _merge_master_rows(df: DataFrame) -> DataFrame:
    """Merge master rows built from different snapshots into one row per segment."""
    latest_record = F.max(
        struct("last_seen", *df.drop(*_SEGMENT_KEY, *_OCCURRENCE_COLUMNS).columns)
    )
    merged = df.groupBy(*_SEGMENT_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.sum("n_snapshots").alias("n_snapshots"),
        latest_record.alias("newest"),
    )
    return merged.select("*", "newest.*").select(*df.columns)


def _mark_active(df: DataFrame, ledger: DataFrame) -> DataFrame:
    latest_snapshots = ledger.groupBy("state").agg(
        F.max(_snapshot_sort_key()).alias("state_end")
    )  # at most 676 states
    return (
        df.join(broadcast(latest_snapshots), "state")
        .withColumn("is_active", expr("last_seen = state_end"))
        .drop("state_end")
    )


def _snapshot_sort_key() -> Column:
    return struct("data_year", "stamp", "table_name")
