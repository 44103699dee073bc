"""Compare the rows of consecutive snapshots as multisets.

All pairs are compared at once. Every row is counted for the one or two pairs that its snapshot
belongs to, grouped by pair and content. This takes one scan and one shuffle regardless of the
number of snapshots. The shuffle key includes the content, so a very large snapshot does not cause
skew, and duplicate rows are partially aggregated before the shuffle.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from milepost.functions.values import FINGERPRINT_COLUMNS, fingerprint, quote_identifier
from milepost.model import (
    DATA_CHANGED,
    INITIAL_VERSION,
    SCHEMA_CHANGED,
    SNAPSHOT_KEY,
    UNCHANGED,
)
from milepost.operators.execution import materialize
from milepost.operators.joins import materialize_lookup
from milepost.operators.stack import SNAPSHOT_ID_KEY, SnapshotStack

# Number of consecutive pairs compared per group. A power of two, so groups never span chains.
_PAIRS_PER_GROUP = 8


def row_diff(stack: SnapshotStack, pairs: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ within a pair, with ``n_previous`` and ``n_current``.

    Full rows are expensive to shuffle, so each group holds a row's counts across several
    consecutive snapshots. Most rows are then shuffled once instead of once per pair.
    """
    rows = stack.rows_of(_assign_group_slots(pairs), ["first_id", "wanted", "slot"])
    counts = rows.groupBy(
        "first_id", "wanted", *map(quote_identifier, stack.content)
    ).agg(
        *(
            F.expr(f"count_if(slot = {slot}) AS n_{slot}")
            for slot in range(_PAIRS_PER_GROUP + 1)
        )
    )
    unpivot_args = ", ".join(
        f"{slot}, n_{slot}, n_{slot + 1}" for slot in range(_PAIRS_PER_GROUP)
    )
    return (
        counts.selectExpr(
            "*",
            f"stack({_PAIRS_PER_GROUP}, {unpivot_args}) AS (slot, n_previous, n_current)",
        )
        .filter("n_previous != n_current AND getbit(wanted, slot) = 1")
        .withColumn("snapshot_id", F.expr("first_id + slot"))
        .select(
            "snapshot_id",
            *map(quote_identifier, stack.content),
            "n_previous",
            "n_current",
        )
    )


def count_changes(stack: SnapshotStack, pairs: DataFrame) -> DataFrame:
    """Add ``n_removed`` and ``n_added`` to the pairs. An updated row counts once in each."""
    return _add_change_counts(
        stack, pairs, _fingerprint_stack(stack).rows_of_pairs(pairs)
    )


def count_shared_column_changes(stack: SnapshotStack, pairs: DataFrame) -> DataFrame:
    """Like ``count_changes``, but compare only the ``shared_columns`` declared by both sides."""
    shared = stack.content_among(array_intersect("columns", "prev_columns"))
    is_shared = transform(lit(stack.content), lambda name: array_contains(shared, name))
    pairs = pairs.withColumns(
        {"shared_columns": sort_array(shared), "is_shared": is_shared}
    )
    masked = {
        name: F.expr(f"IF(is_shared[{index}], {quote_identifier(name)}, NULL)")
        for index, name in enumerate(stack.content)
    }
    rows = stack.rows_of_pairs(pairs, ["is_shared"]).withColumns(masked)
    hashed = rows.select(
        "snapshot_id", "is_previous", *fingerprint(stack.content_fields)
    )
    return _add_change_counts(stack, pairs.drop("is_shared"), hashed)


def classify_versions(
    stack: SnapshotStack,
    snapshots: DataFrame | None = None,
    symmetric: bool = False,
    with_n_rows: bool = False,
) -> DataFrame:
    """Add a ``label`` describing how each snapshot differs from its predecessor.

    Conditions are checked in order: no predecessor, changed column names, removed rows, no change.
    By default a snapshot that only adds rows is UNCHANGED, because all previously published rows
    remain valid; with ``symmetric`` it is DATA_CHANGED. ``n_removed`` and ``n_added`` are null
    when no row comparison was needed.

    Args:
        stack: A stack with column names.
        snapshots: The snapshots to label. Defaults to all snapshots in the stack.
        symmetric: Whether added rows count as a change.
        with_n_rows: Whether to add each snapshot's ``n_rows``, computed in the same scan.
    """
    snapshots = stack.snapshots if snapshots is None else snapshots
    is_first = col("prev_table_name").isNull()
    is_compared = ~is_first & ~col("schema_changed")
    if with_n_rows:
        pairs = snapshots.withColumn("compares", is_compared)
        pairs = pairs.withColumn(
            "prev_table_name", F.expr("IF(compares, prev_table_name, NULL)")
        )
        # Zero the fingerprints of rows that are only counted so they aggregate before the shuffle.
        masked = {
            name: F.expr(f"IF(compares, {name}, 0)") for name in FINGERPRINT_COLUMNS
        }
        hashed = (
            _fingerprint_stack(stack)
            .rows_of_pairs(pairs, ["compares"])
            .withColumns(masked)
        )
    else:
        hashed = _fingerprint_stack(stack).rows_of_pairs(snapshots.filter(is_compared))
    with_counts = _add_change_counts(stack, snapshots, hashed, with_n_rows)
    label = (
        when(is_first, INITIAL_VERSION)
        .when(col("schema_changed"), SCHEMA_CHANGED)
        .when(
            F.expr("n_removed + n_added > 0" if symmetric else "n_removed > 0"),
            DATA_CHANGED,
        )
        .otherwise(UNCHANGED)
    )
    counts = {name: when(is_compared, col(name)) for name in ("n_removed", "n_added")}
    return with_counts.withColumns({"label": label, **counts})


def count_rows(stack: SnapshotStack, snapshots: DataFrame) -> DataFrame:
    """Add ``n_rows`` to snapshots, scanning only the two snapshot key columns."""
    counts = stack.rows.groupBy(*SNAPSHOT_KEY).agg(count("*").alias("n_rows"))
    return snapshots.join(counts, SNAPSHOT_KEY, "left").fillna(0, ["n_rows"])


def checksum_snapshots(stack: SnapshotStack) -> DataFrame:
    """Add ``n_rows`` and a ``checksum`` that matches for snapshots with identical rows.

    The checksum is a sum of row fingerprints, so it is order-independent, sensitive to duplicates
    and computed without shuffling data rows. It is null for an empty snapshot.
    """
    by_snapshot = _fingerprint_stack(stack).rows.groupBy(*SNAPSHOT_KEY)
    checksums = by_snapshot.agg(
        count("*").alias("n_rows"), checksum().alias("checksum")
    )
    return stack.snapshots.join(checksums, SNAPSHOT_KEY, "left").fillna(0, ["n_rows"])


def checksum(n_copies: str = "1") -> Column:
    """Aggregate fingerprints into a checksum, weighting each row by ``n_copies`` (default 1).

    Fingerprints are summed in 16-bit slices to avoid overflowing 64-bit integers.
    """
    slices = [
        f"shiftright({name}, {bit}) & 65535"
        for name in FINGERPRINT_COLUMNS
        for bit in (0, 16, 32, 48)
    ]
    return array(*(F.expr(f"sum(({bits}) * {n_copies})") for bits in slices))


def find_duplicates(stack: SnapshotStack) -> DataFrame:
    """Group each state's snapshots that have the same column names and the same rows.

    ``same_as`` names the group's earliest snapshot. Every other member is flagged ``is_droppable``
    unless it is the latest in its chain.
    """
    snapshots = materialize(checksum_snapshots(stack)).withColumn(
        "identity", struct("state", "columns", "n_rows", "checksum")
    )
    groups = snapshots.groupBy("identity").agg(
        min_by("table_name", "snapshot_id").alias("same_as"),
        count("*").alias("n_identical"),
    )
    return stack.attach(snapshots, groups, ["identity"]).selectExpr(
        *SNAPSHOT_KEY,
        "n_rows",
        "same_as",
        "n_identical",
        "same_as != table_name AND NOT is_latest AS is_droppable",
    )


def compare_copies(stack: SnapshotStack, copies: DataFrame) -> DataFrame:
    """Count each copy's missing and extra rows relative to its reference table, ``held_by``."""
    references = stack.snapshots.selectExpr("state", "table_name AS held_by")
    # Treat each copy as the successor of its reference table, with a synthetic snapshot ID.
    pairs, is_small = materialize_lookup(
        stack.attach(copies, references, references.columns).withColumns(
            {
                "prev_table_name": col("held_by"),
                "snapshot_id": monotonically_increasing_id(),
            }
        )
    )
    return count_changes(
        replace(stack, snapshots=pairs, is_small=is_small), pairs
    ).selectExpr(
        *SNAPSHOT_KEY, "held_by", "n_removed AS n_missing", "n_added AS n_extra"
    )


def _assign_group_slots(pairs: DataFrame) -> DataFrame:
    """Assign each table a ``slot`` in its group of pairs. Pair i compares slots i and i + 1.

    ``wanted`` is a bitmask of the requested pairs in the group.
    """
    slot = f"int(snapshot_id % {_PAIRS_PER_GROUP})"
    sides = f"""array(struct(prev_table_name AS table_name, {slot} AS slot),
                      struct(table_name, {slot} + 1 AS slot))"""
    groups = pairs.groupBy("state", F.expr(f"snapshot_id - {slot} AS first_id")).agg(
        F.expr(f"bit_or(shiftleft(1, {slot})) AS wanted"),
        F.expr(f"array_distinct(flatten(collect_list({sides}))) AS members"),
    )
    return groups.selectExpr("state", "first_id", "wanted", "inline(members)")


def _fingerprint_stack(stack: SnapshotStack) -> SnapshotStack:
    """Return the stack with each row's content replaced by its fingerprint."""
    return stack.with_rows(
        stack.rows.select(*SNAPSHOT_KEY, *fingerprint(stack.content_fields))
    )


def _add_change_counts(
    stack: SnapshotStack,
    snapshots: DataFrame,
    hashed: DataFrame,
    with_n_rows: bool = False,
) -> DataFrame:
    metrics = {"n_removed": "greatest(-change, 0)", "n_added": "greatest(change, 0)"}
    if with_n_rows:
        metrics["n_rows"] = "n_current"
    change_counts = (
        hashed.groupBy("snapshot_id", *FINGERPRINT_COLUMNS)
        .agg(
            F.expr("sum(IF(is_previous, -1, 1)) AS change"),
            F.expr("count_if(NOT is_previous) AS n_current"),
        )
        .groupBy("snapshot_id")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in metrics.items()))
    )
    return stack.attach(snapshots, change_counts, SNAPSHOT_ID_KEY, "left").fillna(
        0, list(metrics)
    )
