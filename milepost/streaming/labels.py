"""Streaming job that labels downloaded snapshots as they arrive in the lake."""

from pyspark.sql import DataFrame, SparkSession

from milepost.model import (
    IDENTIFICATION,
    LISTING_TABLE,
    SNAPSHOT_KEY,
    STATE_YEAR,
    TABLE_KEY,
)
from milepost.operators.chains import discover_snapshots
from milepost.operators.execution import materialize_with_count
from milepost.operators.row_changes import classify_versions
from milepost.sources.lake import Lake
from milepost.sources.store import Change, TableStore
from milepost.streaming.runner import (
    DEFAULT_BATCHES,
    KeyedTable,
    read_stream,
    run_available_batches,
)

__all__ = ["stream_snapshot_labels"]

LABELS = "snapshot_labels"
# Upsert on the stamp rather than the table name, so an original snapshot replaces its copy's row.
_SNAPSHOT_VERSION_KEY = [*STATE_YEAR, "stamp"]


def stream_snapshot_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Label newly listed downloads, and update labels when an older version arrives late.

    Each micro-batch links only the affected version chains and compares only new snapshot pairs.
    """
    lake = Lake(spark, data_dir)
    store = TableStore(spark, output_dir)
    labels = KeyedTable(store, LABELS, _SNAPSHOT_VERSION_KEY)

    def upsert_labels(transaction: Change, listed: DataFrame) -> None:
        existing_labels = labels.read() if labels.exists else None
        tables = (
            listed
            if existing_labels is None
            else _union_known_chain_snapshots(listed, existing_labels)
        )
        (stack,) = lake.stacks([IDENTIFICATION], with_columns=True, listing=tables)
        pending = stack.snapshots
        if existing_labels is not None:
            pending, n_pending = materialize_with_count(
                _find_pairs_to_label(pending, existing_labels)
            )
            if not n_pending:
                return
        new_labels = classify_versions(stack.narrowed_to(pending), pending)
        labels.merge(
            transaction,
            new_labels.select(
                *_SNAPSHOT_VERSION_KEY, "table_name", "prev_table_name", "label"
            ),
        )

    run_available_batches(
        "snapshot_labels",
        read_stream(lake, LISTING_TABLE, store, n_batches),
        store,
        upsert_labels,
    )
    return labels.read().select(*SNAPSHOT_KEY, "prev_table_name", "label")


def _union_known_chain_snapshots(listed: DataFrame, known: DataFrame) -> DataFrame:
    """Union the newly listed tables with known snapshots from the same version chains."""
    affected_snapshots = known.join(
        discover_snapshots(listed, [IDENTIFICATION]), STATE_YEAR, "left_semi"
    )
    return (
        affected_snapshots.select(*SNAPSHOT_KEY)
        .toDF(*TABLE_KEY)
        .union(listed.select(*TABLE_KEY))
    )


def _find_pairs_to_label(snapshots: DataFrame, known: DataFrame) -> DataFrame:
    """Return snapshots that are unlabelled or whose predecessor has changed since labelling."""
    existing_labels = known.selectExpr(
        *SNAPSHOT_KEY, "label", "prev_table_name AS compared_with"
    )
    return (
        snapshots.join(existing_labels, SNAPSHOT_KEY, "left")
        .filter("label IS NULL OR NOT prev_table_name <=> compared_with")
        .drop("label", "compared_with")
    )
