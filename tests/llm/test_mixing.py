import math
import random
from collections import Counter

import numpy as np
import pytest

from milepost.llm import mixing
from tests.compare import rows
from tests.llm.corpus import make_documents, collect_ordered_by_id


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["B"] * 400 + ["a"] * 150 + ["c"] * 8 + ["é"] * 100 + [None] * 120
    return [
        (n, "w " * int(rng.lognormvariate(4, 1)), None, s)
        for n, s in enumerate(sources)
    ]


def test_budget_above_cap_is_redistributed_iteratively():
    targets = mixing.allocate_word_budget(
        np.array([10, 100, 890]), np.array([3.0, 1.0, 1.0]), 3
    )
    assert targets.tolist() == [30, 300, 670]
    assert mixing.allocate_word_budget(
        np.array([1, 99]), np.array([1.0, 0.0]), 3
    ).tolist() == [3, 0]


def test_exponentially_tilted_rates_and_rounded_copies_approximate_targets(spark):
    plan_pdf = mixing.plan_mix(
        make_documents(spark, make_skewed_rows()), (1, 2, 3)
    ).toPandas()
    by_source = plan_pdf.fillna({"source": "null"}).groupby("source")

    capped_target = 3 * by_source["size"].sum()["c"]
    unit_budget = (plan_pdf["size"].sum() - capped_target) / 6
    targets = {
        "B": unit_budget,
        "a": 2 * unit_budget,
        "c": capped_target,
        "é": unit_budget,
        "null": 2 * unit_budget,
    }
    for source, group in by_source:
        (target,) = set(group.target)
        assert target == pytest.approx(targets[source])
        assert (group.rate * group["size"]).sum() == pytest.approx(target, rel=1e-5)
        assert group.taken.sum() == pytest.approx(target, rel=0.01)
        assert all(abs(group.copies - group.rate) < 1) and group.copies.max() <= 3

        shortest = group.loc[group["size"][group["size"] > 0].idxmin()]
        expected_rates = np.minimum(
            np.exp(math.log(shortest.rate) / shortest["size"] * group["size"]), 3
        )
        assert group.rate.to_numpy() == pytest.approx(expected_rates.to_numpy())


def test_resampling_matches_plan_regardless_of_partitioning(spark):
    weights = {"a": 1, None: 1, "é": 1}
    copies = collect_ordered_by_id(
        mixing.plan_mix(make_documents(spark, make_skewed_rows()), weights), "copies"
    )
    resampled_df = mixing.resample_sources(
        make_documents(spark, make_skewed_rows()[::-1], n_partitions=5), weights
    )
    assert Counter(collect_ordered_by_id(resampled_df, "doc_id")) == +Counter(
        dict(enumerate(copies))
    )
    assert not any(copies[:400])


def test_downsampling_without_length_bias_preserves_length_distribution(spark):
    sizes_by_source = {"web": [2000] * 20 + [50] * 800 + [0], "books": [100] * 400}
    doc_specs = [
        (size, source) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    docs = make_documents(
        spark, [(n, "w " * size, None, s) for n, (size, s) in enumerate(doc_specs)]
    )

    def count_copies_by_size(length_bias: float) -> dict[int, int]:
        plan_df = mixing.plan_mix(docs, {"web": 1, "books": 2}, length_bias=length_bias)
        return dict(plan_df.groupBy("size").sum("copies").collect())

    assert count_copies_by_size(0) == pytest.approx(
        {2000: 10, 50: 400, 0: 1, 100: 800}, rel=0.02
    )
    assert count_copies_by_size(1)[2000] < count_copies_by_size(0.5)[2000] < 10


def test_texts_without_words_keep_one_copy(spark):
    docs = make_documents(
        spark, [(1, None, None, "a"), (2, " ", None, "b"), (3, "x y", None, "b")]
    )
    actual = rows(
        mixing.plan_mix(docs, [1]), "doc_id", "size", "target", "copies", "taken"
    )
    assert actual == [(1, 0, 0, 1, 0), (2, 0, 2, 1, 0), (3, 2, 2, 1, 2)]


def test_rejects_invalid_settings(spark, monkeypatch):
    docs = make_documents(spark, [(1, "x", None, "a"), (2, "x", None, "b")])
    with pytest.raises(ValueError, match="negative"):
        mixing.plan_mix(docs, [-1])
    with pytest.raises(ValueError, match="length_bias"):
        mixing.plan_mix(docs, [1], length_bias=2)
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="more than 1 sources"):
        mixing.plan_mix(docs, [1])
