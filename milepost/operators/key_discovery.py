"""Candidate key discovery: find the minimal column sets that uniquely identify a snapshot's rows.

Shuffling every row once per candidate would multiply the data by hundreds. Instead, each task
checks all candidates against its own chunk of rows, where a single duplicate eliminates a
candidate. This is sufficient for a snapshot that fits in one chunk. For larger snapshots, only the
minimal remaining candidates are checked across tasks, and each only against rows that have a
non-unique value in every one of its columns.

Column sets are represented as bitmasks over the stack's content columns.
"""

from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    getbit,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from milepost.functions.values import FINGERPRINT_COLUMNS, fingerprint
from milepost.model import SNAPSHOT_KEY
from milepost.operators.batches import factorize
from milepost.operators.execution import materialize, materialize_with_metrics
from milepost.operators.joins import join_lookup
from milepost.operators.row_changes import count_rows
from milepost.operators.stack import SNAPSHOT_ID_KEY, SnapshotStack

CHUNK_ROWS = 100_000
_HEAD_ROWS = 2_000  # Most candidates hit a duplicate early, which avoids sorting the whole chunk.
_MAX_COLUMNS = 63


def candidate_keys(
    stack: SnapshotStack,
    snapshots: DataFrame,
    max_width: int,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return each snapshot's minimal unique sets of up to ``max_width`` declared columns.

    Rows are deduplicated first. A snapshot with fewer than two distinct rows has no keys.
    """
    if max_width < 1 or len(stack.content) > _MAX_COLUMNS:
        raise ValueError(
            f"Needs a positive max_width and at most {_MAX_COLUMNS} content columns"
        )
    df = _chunk_distinct_rows(stack, snapshots, chunk_rows)
    minimal_keys = _minimal_keys_sql(len(stack.content), max_width)

    def checkpoint_candidates(candidates: DataFrame) -> tuple[DataFrame, bool]:
        candidates = candidates.withColumn(
            "unproven", expr(f"array_except({minimal_keys}, proven)")
        )
        candidates, metrics = materialize_with_metrics(
            candidates, n_open=count_if(size("unproven") > 0)
        )
        return candidates, metrics["n_open"] > 0

    candidates, has_unproven = checkpoint_candidates(
        _check_keys_within_chunks(df, max_width)
    )
    if has_unproven:
        pending_snapshots = candidates.filter("size(unproven) > 0").select(
            "snapshot_id"
        )
        df = stack.attach(df, pending_snapshots, SNAPSHOT_ID_KEY)
        df = materialize(df.withColumn("row_id", monotonically_increasing_id()))
    while (
        has_unproven
    ):  # At most max_width passes, since each leaves only wider candidates.
        candidates, has_unproven = checkpoint_candidates(
            _check_keys_across_chunks(stack, df, candidates, max_width)
        )

    names = F.filter(lit(stack.content), lambda _, index: getbit("key", index) == 1)
    return (
        stack.with_snapshot(candidates, [*SNAPSHOT_KEY, "columns"])
        .withColumn("key", explode(expr(minimal_keys)))
        .withColumn("names", sort_array(names))
        .filter("size(array_except(names, columns)) = 0")
        .selectExpr(
            *SNAPSHOT_KEY,
            "array_join(names, ',') AS key_columns",
            "size(names) AS width",
            "n_rows AS n_distinct_rows",
        )
    )


def _minimal_keys_sql(n_columns: int, max_width: int) -> str:
    """Build SQL for the sets in ``survivors`` that do not extend another by one column."""
    bits = ", ".join(f"{1 << index}L" for index in range(n_columns))
    supersets = f"""transform(filter(survivors, mask -> bit_count(mask) < {max_width}),
        mask -> array_remove(transform(array({bits}), bit -> mask | bit), mask))"""
    return f"array_except(survivors, flatten({supersets}))"


def _chunk_distinct_rows(
    stack: SnapshotStack, snapshots: DataFrame, chunk_rows: int
) -> DataFrame:
    """Deduplicate rows and hash them into chunks, scaling the chunk count to each snapshot."""
    row_counts = count_rows(stack, snapshots)
    chunk = pmod(xxhash64(*stack.content), expr(f"n_rows DIV {chunk_rows} + 1"))
    df = stack.rows_of(row_counts, ["snapshot_id", "n_rows"])
    return df.select("snapshot_id", chunk.alias("chunk"), *stack.content).distinct()


def _check_keys_within_chunks(df: DataFrame, max_width: int) -> DataFrame:
    """Return, per snapshot, the column sets that are unique within every chunk as ``survivors``.

    They are also marked ``proven`` if the snapshot has only one chunk.
    """

    def check_chunk(chunk: pa.Table) -> pa.Table:
        # Every chunk emits the empty set, which is used to count its snapshot's chunks and rows.
        masks = [
            0,
            *_find_unique_column_sets(
                chunk.drop_columns(["snapshot_id", "chunk"]), max_width
            ),
        ]
        ids = pa.repeat(chunk["snapshot_id"][0], len(masks))
        return pa.table(
            {"snapshot_id": ids, "mask": masks, "n_rows": [len(chunk)] * len(masks)}
        )

    chunk_results = df.groupBy("snapshot_id", "chunk").applyInArrow(
        check_chunk, "snapshot_id bigint, mask bigint, n_rows bigint"
    )
    mask_counts = chunk_results.groupBy("snapshot_id", "mask").agg(
        F.sum("n_rows").alias("n_rows"), count("*").alias("n_chunks")
    )
    unique_in_all = (
        "filter(tallies, tally -> tally.mask > 0 AND tally.n_chunks = n_chunks).mask"
    )
    return (
        mask_counts.groupBy("snapshot_id")
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.max("n_chunks").alias("n_chunks"),
            collect_list(struct("mask", "n_chunks")).alias(
                "tallies"
            ),  # one per candidate
        )
        .filter("n_rows > 1")
        .withColumn("survivors", expr(unique_in_all))
        .selectExpr(
            "snapshot_id",
            "n_rows",
            "survivors",
            "IF(n_chunks = 1, survivors, array()) AS proven",
        )
    )


def _check_keys_across_chunks(
    stack: SnapshotStack, df: DataFrame, candidates: DataFrame, max_width: int
) -> DataFrame:
    """Validate the ``unproven`` column sets across each snapshot by grouping on fingerprints."""
    indexes = f"filter(sequence(0, {len(stack.content) - 1}), i -> getbit(mask, i) = 1) AS indexes"
    unproven_keys = candidates.selectExpr(
        "snapshot_id", "explode(unproven) AS mask"
    ).selectExpr("*", indexes)
    hash_groups = zip(*(fingerprint([field]) for field in stack.content_fields))
    hashes = [
        array(*group).alias(name)
        for name, group in zip(FINGERPRINT_COLUMNS, hash_groups)
    ]
    unique_value_masks = _find_unique_value_columns(
        df.select("row_id", "snapshot_id", hashes[0])
    )
    hashed = df.join(unique_value_masks, "row_id", "left").select(
        "snapshot_id", expr("coalesce(unrepeated, 0) AS unrepeated"), *hashes
    )
    key_hashes = (
        xxhash64(*(expr(f"get({name}, get(indexes, {i}))") for i in range(max_width)))
        for name in FINGERPRINT_COLUMNS
    )
    rejected_keys = (
        join_lookup(hashed, unproven_keys, SNAPSHOT_ID_KEY, costly=True)
        .filter("mask & unrepeated = 0")
        .groupBy("snapshot_id", "mask", *key_hashes)
        .count()
        .filter("count > 1")
        .groupBy("snapshot_id")
        .agg(collect_set("mask").alias("refuted"))
    )
    return candidates.join(rejected_keys, "snapshot_id", "left").selectExpr(
        "snapshot_id",
        "n_rows",
        "array_except(survivors, coalesce(refuted, array())) AS survivors",
        "concat(proven, unproven) AS proven",
    )


def _find_unique_value_columns(hashed: DataFrame) -> DataFrame:
    """Return, per ``row_id``, a bitmask of the columns whose value is unique in the snapshot.

    Hash collisions are harmless: they only cause a row to be checked unnecessarily.
    """
    return (
        hashed.select(
            "row_id",
            "snapshot_id",
            posexplode(FINGERPRINT_COLUMNS[0]).alias("index", "value"),
        )
        .groupBy("snapshot_id", "index", "value")
        .agg(count("*").alias("n_rows"), F.min("row_id").alias("row_id"))
        .filter("n_rows = 1")
        .groupBy("row_id")
        .agg(expr("bit_or(shiftleft(1L, index)) AS unrepeated"))
    )


def _find_unique_column_sets(table: pa.Table, max_width: int) -> set[int]:
    """Return the bitmasks of the column sets that are unique in the table.

    Each duplicate pair prunes every subset of the columns on which the two rows match.
    """
    codes = np.stack([factorize(column)[0] for column in table.columns])
    unique_masks, agree_sets = set(), []
    for width in range(1, max_width + 1):
        for indexes in combinations(range(len(codes)), width):
            mask = _to_bitmask(indexes)
            if any(mask ^ (1 << index) in unique_masks for index in indexes):
                unique_masks.add(mask)
            elif not any(mask & agree_set == mask for agree_set in agree_sets):
                pair = _find_duplicate_pair(codes[indexes, :_HEAD_ROWS])
                if pair is None and len(table) > _HEAD_ROWS:
                    pair = _find_duplicate_pair(codes[indexes, :])
                if pair is None:
                    unique_masks.add(mask)
                else:
                    agree_sets.append(
                        _to_bitmask(np.flatnonzero(np.equal(*codes[:, pair].T)))
                    )
    return unique_masks


def _find_duplicate_pair(codes: np.ndarray) -> np.ndarray | None:
    """Return the indexes of two rows that match on all given columns, or None if no rows do."""
    combined, n_rows = codes[0], codes.shape[1]
    for column in codes[1:]:
        if combined.max() >= 2**62 // n_rows:
            combined = np.unique(combined, return_inverse=True)[1]
        combined = combined * n_rows + column
    sorted_codes = np.sort(combined)
    duplicates = sorted_codes[1:][sorted_codes[1:] == sorted_codes[:-1]]
    return np.flatnonzero(combined == duplicates[0])[:2] if len(duplicates) else None


def _to_bitmask(indexes: Iterable[int]) -> int:
    return sum(1 << int(index) for index in indexes)
