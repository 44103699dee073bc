import random
from collections import Counter

import pyarrow as pa
import pytest

from milepost.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    build_misra_gries_summary,
)
from tests.compare import rows
from tests.llm.corpus import make_documents


@pytest.mark.parametrize("n_counters", [1, 1000])
def test_broadcast_and_shuffle_paths_find_same_duplicate_groups(spark, n_counters):
    texts = ["Abc", "aBC", "abc ", "É", "é", None, "", *["hot"] * 20]
    docs = make_documents(spark, list(enumerate(texts)), n_partitions=3)

    result = rows(
        find_exact_duplicates(docs, n_counters=n_counters),
        "doc_id",
        "keep_id",
        "group_size",
    )
    assert result[:5] == [(0, 1, 2), (1, 1, 2), (2, 2, 1), (3, 3, 1), (4, 4, 1)]
    assert result[5:] == [(5, 6, 2), (6, 6, 2), *((n, 26, 20) for n in range(7, 27))]
    deduplicated = rows(
        drop_exact_duplicates(docs, n_counters=n_counters), "doc_id", "text"
    )
    assert deduplicated == [(n, texts[n]) for n in (1, 2, 3, 4, 6, 26)]


@pytest.mark.parametrize("n_counters", [1, 1000])
def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark, n_counters):
    docs = make_documents(
        spark, [(7, "a"), (7, "a"), (None, "a"), (None, "b"), (None, "b"), (7, "c")]
    )
    result = find_exact_duplicates(docs, n_counters=n_counters)
    assert result.count() == 6
    assert rows(result.filter("kept"), "doc_id", "group_size") == [
        (None, 2),
        (7, 1),
        (7, 3),
    ]
    deduplicated = rows(
        drop_exact_duplicates(docs, n_counters=n_counters), "doc_id", "text"
    )
    assert deduplicated == [(None, "b"), (7, "a"), (7, "c")]


def test_misra_gries_summary_has_bounded_size_and_undercount():
    rng, n_counters = random.Random(1), 9
    stream = [b"%d" % int(rng.paretovariate(0.6)) for _ in range(5000)]
    batches = pa.table({"digest": stream}).to_batches(max_chunksize=64)
    summary = pa.Table.from_batches(
        build_misra_gries_summary(batches, n_counters)
    ).to_pydict()

    counters = dict(zip(summary["digest"], summary["n"]))
    assert 0 < len(counters) <= n_counters
    for digest, count in Counter(stream).items():
        assert (
            count - len(stream) / (n_counters + 1) <= counters.get(digest, 0) <= count
        )


def test_broadcasts_only_verified_heavy_hitters(spark):
    digest_expr = (
        "binary(string(CASE WHEN id % 3 = 0 THEN -1 WHEN id < 9 THEN -2 ELSE id END))"
    )
    digests = spark.range(0, 300, 1, 4).selectExpr(
        "id", "id AS place", f"{digest_expr} AS digest"
    )
    heavy_hitters = find_heavy_hitters(digests, n_rows=300, n_counters=10)
    assert rows(heavy_hitters, "digest", "group_size", "winner.id") == [
        (b"-1", 100, 297)
    ]
