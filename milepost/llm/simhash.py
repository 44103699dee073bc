"""Near-duplicate detection using SimHash fingerprints.

A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's word
shingles. Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than a shingle
is treated as one shingle. Null or blank text has fingerprint 0, which is matched like any other.
Duplicate groups are the connected components of fingerprints linked by a Hamming distance of at
most ``max_distance``.

Fingerprints are deduplicated before the search, so exact duplicates share one entry. Each group is
identified by its minimum id, which is null only if all its ids are null. Empty input returns an
empty result.
"""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    struct,
    xxhash64,
)

from milepost.functions.values import row_hash
from milepost.llm.frames import add_text_columns, wrap_rows, wrapped_column
from milepost.llm.hamming import BITS, plan_segments, find_spanning_edges
from milepost.operators.components import connected_components
from milepost.operators.execution import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from milepost.operators.joins import join_lookup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
# Keeps the per-bit counts of a batch from overflowing uint16.
_SHINGLES_PER_BATCH = 50_000


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (bigint) and ``component_id``. No text is shuffled."""
    text_df = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    fingerprints_df = _materialize_fingerprints(text_df, shingle_words)
    joined_df = join_lookup(
        fingerprints_df,
        _find_duplicate_groups(fingerprints_df, max_distance),
        ["code"],
        "left",
    )
    result_df = joined_df.select("id", "code", coalesce("least_id", "id"))
    return result_df.toDF(id_column, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row with the minimum id per group, even if that id is not unique."""
    text = wrapped_column(text_column)
    rows_df = wrap_rows(docs).withColumn(
        "id", _row_key(wrapped_column(id_column), text)
    )
    fingerprints_df = _materialize_fingerprints(
        rows_df.select("id", text.alias("text")), shingle_words
    )
    keep_flags_df, metrics = materialize_with_metrics(
        join_lookup(
            fingerprints_df,
            _find_duplicate_groups(fingerprints_df, max_distance),
            ["code"],
        )
        .groupBy("id", expr("id = least_id AS stays"))
        .count()
        .filter("NOT stays OR count > 1")
        .drop("count"),
        n_repeated=count_if("stays"),
    )
    flagged_df = join_lookup(rows_df, keep_flags_df, ["id"], "left")
    deduplicated_df = flagged_df.filter("stays IS NULL").select("row")
    if metrics["n_repeated"]:
        rank = row_number().over(
            Window.partitionBy("id").orderBy(row_hash(rows_df.schema))
        )
        ranked_df = flagged_df.filter("stays").select("row", rank.alias("rank"))
        deduplicated_df = deduplicated_df.union(
            ranked_df.filter("rank = 1").select("row")
        )
    return deduplicated_df.select("row.*")


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shifted = (
        itertools.islice(words, n, None) for n in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), itertools.repeat(_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for batch in itertools.batched(hashes, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[list[int]]:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [[compute_simhash(text, shingle_words) for text in encoded]]


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    kernel = partial(_compute_fingerprints, shingle_words=shingle_words)
    return materialize(
        add_text_columns(docs, "text", kernel, "code bigint").drop("text")
    )


def _row_key(doc_id: Column, text: Column) -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes texts that share an id."""
    return struct(
        doc_id.isNull().alias("is_null"),
        doc_id.alias("id"),
        xxhash64(text).alias("text"),
    )


def _find_duplicate_groups(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each ``code`` to its group's minimum id (``least_id``), omitting single-row groups."""
    codes_df, n_codes = materialize_with_count(
        fingerprints_df.groupBy("code").agg(
            F.min("id").alias("id"), count("*").alias("n_rows")
        )
    )
    # Materialize the edges before shuffling: a retried task may pick a different spanning forest.
    edges_df = materialize(
        find_spanning_edges(
            codes_df, max_distance, plan_segments(n_codes, max_distance)
        )
    )
    components_df = connected_components(
        edges_df.distinct().withColumn("scope", lit(0))
    )
    members_df = materialize(
        codes_df.join(
            components_df.selectExpr("node AS code", "component"), "code", "left"
        )
        .filter("n_rows > 1 OR component IS NOT NULL")
        .selectExpr("code", "id", "coalesce(component, code) AS component")
    )
    min_ids_df = members_df.groupBy("component").agg(F.min("id").alias("least_id"))
    return join_lookup(members_df, min_ids_df, ["component"]).select("code", "least_id")
