"""Version chains and row-level diffs between consecutive snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from milepost.functions.values import total
from milepost.model import (
    IDENTIFICATION,
    LISTING_TABLE,
    METADATA,
    ROAD_FAMILIES,
    SNAPSHOT_KEY,
)
from milepost.operators import archive, row_changes
from milepost.operators.chains import classify_tables, family_prefix_filter
from milepost.operators.execution import union_all
from milepost.operators.stack import SnapshotStack
from milepost.sources.folder_reader import read_snapshot_folders
from milepost.sources.lake import Lake
from milepost.sources.store import TableStore

__all__ = [
    "classify_folders",
    "classify_versions",
    "classify_versions_symmetric",
    "duplicate_snapshots",
    "restore_archived_snapshot",
    "row_diff",
    "row_diff_symmetric",
    "shared_column_diff",
    "snapshot_chains",
    "snapshot_delta_archive",
    "verify_snapshot_copies",
]

ARCHIVE_INDEX = "archive_index"
ARCHIVE_CHANGES = "archive_changes"


def snapshot_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover each family's snapshots, link them to their predecessors and number the versions."""
    return Lake(spark, data_dir).snapshots()


def classify_versions(
    spark: SparkSession, data_dir: str, symmetric: bool = False
) -> DataFrame:
    """Return the label a load would assign to each road snapshot, with changed row counts.

    A snapshot with only added rows is UNCHANGED unless ``symmetric`` is set. ``n_removed`` and
    ``n_added`` are null for a first version and across a schema change.
    """

    def classify_stack(stack: SnapshotStack) -> DataFrame:
        labels_df = row_changes.classify_versions(
            stack, symmetric=symmetric, with_n_rows=True
        )
        return labels_df.select(
            "family", *SNAPSHOT_KEY, "n_rows", "n_removed", "n_added", "label"
        )

    return union_all(
        map(classify_stack, Lake(spark, data_dir).stacks(with_columns=True))
    )


def classify_versions_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each road snapshot, treating added rows as changes too."""
    return classify_versions(spark, data_dir, symmetric=True)


def row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows removed since the previous version for each DATA_CHANGED download.

    Updated rows appear with their old values. Pairs with a schema change are excluded.
    """
    stack = Lake(spark, data_dir).downloads(with_columns=True)
    return (
        _diff_same_schema_pairs(stack)
        .selectExpr(
            *SNAPSHOT_KEY, *stack.content, "n_previous - n_current AS n_removed"
        )
        .filter("n_removed > 0")
    )


def row_diff_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both removed and added rows between consecutive metadata snapshots.

    Bounding boxes are compared element-wise. Pairs with a schema change are excluded.
    """
    (stack,) = Lake(spark, data_dir).stacks([METADATA], with_columns=True)
    return _diff_same_schema_pairs(stack)


def _diff_same_schema_pairs(stack: SnapshotStack) -> DataFrame:
    pairs_df = stack.pairs.filter("NOT schema_changed")
    return stack.with_snapshot(row_changes.row_diff(stack, pairs_df))


def shared_column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect data changes in SCHEMA_CHANGED pairs by comparing their shared columns."""

    def count_changes(stack: SnapshotStack) -> DataFrame:
        counts_df = row_changes.count_shared_column_changes(
            stack, stack.pairs.filter("schema_changed")
        )
        return counts_df.select(*SNAPSHOT_KEY, "shared_columns", "n_removed", "n_added")

    return union_all(
        map(count_changes, Lake(spark, data_dir).stacks(with_columns=True))
    )


def duplicate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates of earlier snapshots within each state, and flag those that can be dropped.

    Includes rollbacks and duplicates across years. Nothing is deleted.
    """
    stacks = Lake(spark, data_dir).stacks(with_columns=True)
    return union_all(map(row_changes.find_duplicates, stacks))


def verify_snapshot_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each copy of a road snapshot, such as a ``_bak`` table, with the original.

    Loads ignore copies. If ``n_extra`` is positive, dropping the copy would lose rows. If
    ``n_missing`` is positive, the copy is not a complete backup.
    """
    lake = Lake(spark, data_dir)
    tables_df = classify_tables(
        lake.read(LISTING_TABLE).filter(family_prefix_filter(ROAD_FAMILIES))
    )
    copies_df = tables_df.filter("role = 'COPY'").withColumnRenamed(
        "table_schema", "state"
    )
    return union_all(
        row_changes.compare_copies(stack, copies_df) for stack in lake.stacks()
    )


def classify_folders(spark: SparkSession, folders_dir: str) -> DataFrame:
    """Classify downloads in a lake of ``<state>/<table_name>`` folders, using only the files."""
    stack = read_snapshot_folders(spark, folders_dir, IDENTIFICATION)
    labels_df = row_changes.classify_versions(stack)
    return labels_df.selectExpr(
        *SNAPSHOT_KEY, "bigint(size(columns)) AS n_columns", "n_rows", "label"
    )


def snapshot_delta_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the downloads as row-level deltas and summarize each snapshot restored from them.

    The archive is only published once every restored snapshot matches its original's checksum.
    """
    stack = Lake(spark, data_dir).downloads()
    with TableStore(spark, output_dir).commit() as change:
        index_df = change.replace(ARCHIVE_INDEX, archive.build_archive_index(stack))
        changes_df = change.replace(
            ARCHIVE_CHANGES, archive.build_archive_changes(stack)
        )
        restored_df = archive.restore_snapshots(index_df, changes_df)
        archive.verify_restored(stack, restored_df)

    change_counts_df = changes_df.groupBy("snapshot_id").agg(
        expr("sum(greatest(change, 0)) AS n_added"),
        expr("sum(greatest(-change, 0)) AS n_removed"),
    )
    stats_df = restored_df.groupBy("snapshot_id").agg(
        F.sum("n_copies").alias("n_rows"),
        count_distinct("tmc").alias("n_segments"),
        total(col("aadt") * col("n_copies")).alias("aadt_sum"),
    )
    summary_df = index_df.join(change_counts_df, "snapshot_id", "left").join(
        stats_df, "snapshot_id", "left"
    )
    return summary_df.drop("snapshot_id").fillna(0)


def restore_archived_snapshot(
    spark: SparkSession, archive_dir: str, state: str, table_name: str
) -> DataFrame:
    """Restore one snapshot's rows from an archive written by ``snapshot_delta_archive``."""
    store = TableStore(spark, archive_dir)
    index_df = store.read(ARCHIVE_INDEX)
    changes_df = store.read(ARCHIVE_CHANGES)
    return archive.restore_snapshot(index_df, changes_df, state, table_name)
