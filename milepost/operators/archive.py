"""Archive each snapshot chain as a base snapshot plus row-level deltas, and restore from it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead

from milepost.functions.values import fingerprint
from milepost.model import SNAPSHOT_KEY
from milepost.operators.joins import join_lookup
from milepost.operators.row_changes import checksum, checksum_snapshots, row_diff
from milepost.operators.stack import SnapshotStack, get_chain_id, get_first_snapshot_id


class ArchiveMismatchError(RuntimeError):
    """Raised when snapshots restored from an archive do not match the originals."""


def build_archive_changes(stack: SnapshotStack) -> DataFrame:
    """Return the rows that each snapshot adds (``change`` > 0) or removes (``change`` < 0).

    The first snapshot in a chain has no predecessor, so all of its rows are additions.
    """
    changes = row_diff(stack, stack.snapshots)
    return changes.selectExpr(
        "snapshot_id", *stack.content, "n_current - n_previous AS change"
    )


def build_archive_index(stack: SnapshotStack) -> DataFrame:
    """List all archived snapshots. Unchanged ones have no deltas and are recorded only here."""
    return stack.snapshots.select("snapshot_id", *SNAPSHOT_KEY)


def restore_snapshots(index: DataFrame, changes: DataFrame) -> DataFrame:
    """Restore the distinct rows of every archived snapshot, with their counts in ``n_copies``.

    A row's count is valid from one of its changes until the next, or until the end of the chain.
    """
    content_cols = _content_columns(changes)
    last_ids = index.groupBy(get_chain_id().alias("chain")).agg(
        F.max("snapshot_id").alias("last_id")
    )
    history_window = Window.partitionBy("chain", *content_cols).orderBy("snapshot_id")
    validity_intervals = (
        join_lookup(changes.withColumn("chain", get_chain_id()), last_ids, ["chain"])
        .withColumns(
            {
                "n_copies": F.sum("change").over(history_window),
                "next_change": lead("snapshot_id").over(history_window),
            }
        )
        .filter("n_copies > 0")
    )
    return validity_intervals.selectExpr(
        "explode(sequence(snapshot_id, coalesce(next_change - 1, last_id))) AS snapshot_id",
        *content_cols,
        "n_copies",
    )


def restore_snapshot(
    index: DataFrame, changes: DataFrame, state: str, table_name: str
) -> DataFrame:
    """Restore one archived snapshot, including duplicate rows. Reads only its chain's changes."""
    index_entry = index.filter(
        (col("state") == state) & (col("table_name") == table_name)
    )
    id_range = index_entry.select(get_first_snapshot_id(), "snapshot_id").first()
    if id_range is None:
        raise KeyError(f"{state}.{table_name} is not in the archive")
    content_cols = _content_columns(changes)
    counts = (
        changes.filter(col("snapshot_id").between(*id_range))
        .groupBy(*content_cols)
        .agg(F.sum("change").alias("n_copies"))
        .filter("n_copies > 0")
    )
    # Explode duplicates in chunks so that a heavily duplicated row never builds one huge array.
    chunks = counts.selectExpr("*", "explode(sequence(0, n_copies - 1, 10000)) AS done")
    explode_expr = "explode(sequence(1, least(n_copies - done, 10000)))"
    return (
        chunks.hint("rebalance")
        .selectExpr(*content_cols, explode_expr)
        .select(*content_cols)
    )


def verify_restored(stack: SnapshotStack, restored: DataFrame) -> None:
    """Raise ``ArchiveMismatchError`` if any restored checksum differs from the original's."""
    hashed = restored.select(
        "snapshot_id", "n_copies", *fingerprint(stack.content_fields)
    )
    restored_checksums = hashed.groupBy("snapshot_id").agg(
        checksum("n_copies").alias("restored")
    )
    compared = checksum_snapshots(stack).join(restored_checksums, "snapshot_id", "full")
    n_mismatched = compared.filter("NOT checksum <=> restored").count()
    if n_mismatched:
        raise ArchiveMismatchError(
            f"{n_mismatched} snapshots differ from their restored form"
        )


def _content_columns(changes: DataFrame) -> list[str]:
    return [name for name in changes.columns if name not in ("snapshot_id", "change")]
