"""Exact deduplication that avoids shuffle skew from very frequent texts.

Misra-Gries summaries find every digest that occurs in more than ``1 / (n_counters + 1)`` of the
rows. An exact count verifies these heavy hitters and selects the row to keep for each. The result
is broadcast, so their duplicates are resolved without a shuffle. Only the remaining rows are
shuffled by digest, and none of their groups is large.

Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty. Each
group keeps exactly one row with the largest id, even if that id is not unique. Null ids sort
lowest. Empty input produces an empty result.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnull,
    lower,
    monotonically_increasing_id,
    row_number,
    struct,
)

from milepost.functions.values import row_hash
from milepost.llm.frames import add_text_columns, wrap_rows, wrapped_column
from milepost.operators.execution import materialize, materialize_with_count

N_COUNTERS = 10_000


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    n_counters: int = N_COUNTERS,
) -> DataFrame:
    """Map each row to the row kept for its duplicate group, without shuffling the text.

    Args:
        n_counters: Size of each task's summary, and the maximum number of rows to broadcast.

    Returns:
        The id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one row per input row.
    """
    digests, n_rows = _materialize_digests(docs, id_column, text_column)
    joined = digests.join(
        find_heavy_hitters(digests, n_rows, n_counters), "digest", "left"
    )

    frequent = joined.filter("winner IS NOT NULL").selectExpr(
        "id",
        "winner.id AS keep_id",
        "group_size",
        "place = winner.place AS kept",
        "digest",
    )
    rank_window = Window.partitionBy("digest").orderBy(desc("id"), desc("place"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    infrequent = joined.filter("winner IS NULL").select(
        "id",
        F.max("id").over(group_window).alias("keep_id"),
        count("*").over(group_window).alias("group_size"),
        (row_number().over(rank_window) == 1).alias("kept"),
        "digest",
    )
    result = frequent.unionByName(infrequent).withColumn(
        "digest", lower(F.hex("digest"))
    )
    return result.toDF(id_column, "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    n_counters: int = N_COUNTERS,
) -> DataFrame:
    """Deduplicate by text, keeping all columns. Heavy hitters are pruned before the shuffle."""
    heavy_hitters = find_heavy_hitters(
        *_materialize_digests(docs, id_column, text_column), n_counters
    )
    df = _with_digest(wrap_rows(docs), wrapped_column(text_column))
    doc_id = wrapped_column(id_column)
    candidates = df.join(heavy_hitters, "digest", "left").filter(
        isnull("winner") | doc_id.eqNullSafe(col("winner.id"))
    )
    rank_window = Window.partitionBy("digest").orderBy(
        doc_id.desc(), row_hash(df.schema)
    )
    return (
        candidates.select("row", row_number().over(rank_window).alias("rank"))
        .filter("rank = 1")
        .select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, n_rows: int, n_counters: int) -> DataFrame:
    """Return ``digest``, ``group_size`` and ``winner`` per heavy hitter, with a broadcast hint.

    Per-task summaries are summed and truncated to the largest counters, which preserves their error
    bound (Agarwal et al., "Mergeable summaries", 2012).
    """
    summaries = digests.select("digest").mapInArrow(
        partial(build_misra_gries_summary, n_counters=n_counters),
        "digest binary, n bigint",
    )
    merged = summaries.groupBy("digest").agg(F.sum("n").alias("n"))
    candidates = merged.orderBy(desc("n"), "digest").limit(n_counters)
    heavy_hitters = (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(
            count("*").alias("group_size"), F.max(struct("id", "place")).alias("winner")
        )
        .filter(col("group_size") > max(1, n_rows // (n_counters + 1)))
    )
    return broadcast(materialize(heavy_hitters))


def build_misra_gries_summary(
    batches: Iterable[pa.RecordBatch], n_counters: int
) -> Iterator[pa.RecordBatch]:
    """Build a Misra-Gries summary of a stream of digests, one batch at a time."""
    counters = pa.schema({"digest": pa.binary(), "n": pa.int64()}).empty_table()
    for batch in batches:
        increments = pa.table(
            [batch["digest"], np.ones(batch.num_rows, int)], schema=counters.schema
        )
        grouped = pa.concat_tables([counters, increments]).group_by(
            "digest", use_threads=False
        )
        counters = grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
        if counters.num_rows > n_counters:
            counts = counters["n"].to_numpy()
            counts = counts - np.partition(counts, -n_counters - 1)[-n_counters - 1]
            counters = pa.table({"digest": counters["digest"], "n": counts}).filter(
                counts > 0
            )
    yield from counters.to_batches()


def _materialize_digests(
    docs: DataFrame, id_column: str, text_column: str
) -> tuple[DataFrame, int]:
    """Materialize and count rows of ``id``, ``digest`` and ``place``, a unique tie-breaker."""
    projected = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    digests = _with_digest(projected, "text").drop("text")
    return materialize_with_count(
        digests.withColumn("place", monotonically_increasing_id())
    )


def _with_digest(df: DataFrame, text: Column | str) -> DataFrame:
    return add_text_columns(df, text, _compute_digests, "digest binary")


def _compute_digests(texts: pa.Array) -> list[list[bytes]]:
    lowercased = pc.ascii_lower(texts).cast(pa.large_binary())
    return [[hashlib.sha256(text).digest() for text in lowercased.to_pylist()]]
