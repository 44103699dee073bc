"""Compare estimates with exact results, including on snapshots too large for exact sketches."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from milepost.plans import estimates
from tests.compare import run_sql
from tests.lakes import SmallLake, make_segment


@pytest.fixture(scope="module", params=["large", "odd"])
def data_dir(request, spark, odd_lake, tmp_path_factory):
    if request.param == "odd":
        return odd_lake
    rng = random.Random(8)
    records = [
        make_segment(
            f"c{n}",
            road=rng.choice(["", "main", None, *[f"r{n}"] * 30]),
            county=str(int(rng.paretovariate(0.5))),
            miles=rng.lognormvariate(0, 1),
            aadt=rng.randrange(20),
        )
        for n in range(24_000)
    ]
    lake = SmallLake(tmp_path_factory.mktemp("large"))
    lake.chain(
        records[:15_000],
        records[5_000:],
        rng.sample(records[:15_000] * 2, 30_000),
        [],
        [],
    )
    lake.chain(records[:50], year=2021)
    return lake.write()


@pytest.fixture(scope="module")
def download_rows(data_dir):
    return run_sql(data_dir, "FROM download_rows")


def test_distinct_counts(spark, data_dir, download_rows):
    exact = defaultdict(set)
    for row, column in itertools.product(
        download_rows, ["tmc", "road", "cross_street"]
    ):
        for group in [
            (0, None, None),
            (1, row["state"], None),
            (2, row["state"], row["data_year"]),
        ]:
            exact[*group, column].add(row[column])

    actual = {
        row[:4]: row.estimate
        for row in estimates.approx_distinct_rollup(spark, data_dir).collect()
    }
    assert actual == {
        key: pytest.approx(len(values - {None}), rel=0.03)
        for key, values in exact.items()
    }


def test_quantiles(spark, data_dir, download_rows):
    exact = defaultdict(list)
    for row, column in itertools.product(
        download_rows, ["miles", "aadt", "truck_aadt"]
    ):
        if row[column] is not None and math.isfinite(row[column]):
            exact[row["state"], row["table_name"], column].append(row[column])

    actual = estimates.approx_column_quantiles(spark, data_dir).collect()
    assert sorted(row[:4] for row in actual) == sorted(
        (*k, p) for k in exact for p in (1, 25, 50, 75, 99)
    )
    for row in actual:
        values = exact[row[:3]]
        assert row.n_values == len(values) and row.estimate in values
        assert 100 * sum(value < row.estimate for value in values) <= (
            row.pct + 1
        ) * len(values)
        assert 100 * sum(value <= row.estimate for value in values) >= (
            row.pct - 1
        ) * len(values)


def test_frequent_values(spark, data_dir, download_rows):
    exact = defaultdict(Counter)
    for row, column in itertools.product(
        download_rows, ["road", "county", "cross_street", "direction"]
    ):
        if row[column] is not None:
            exact[row["state"], column][row[column]] += 1

    actual = {
        row[:3]: row
        for row in estimates.approx_frequent_values(spark, data_dir).collect()
    }
    for key, counts in exact.items():
        n_values = counts.total()
        assert all(
            (*key, value) in actual
            for value, n in counts.items()
            if n >= 0.02 * n_values
        )
    for (*key, value), row in actual.items():
        counts = exact[tuple(key)]
        assert row.n_values == counts.total() and counts[value] >= 0.01 * row.n_values
        assert abs(row.estimate - counts[value]) <= 0.002 * row.n_values


def test_similarity(spark, data_dir, download_rows):
    contents = defaultdict(set)
    chains = defaultdict(list)
    for row in download_rows:
        contents[row["state"], row["table_name"]].add(repr(row["content"]))
    for row in run_sql(data_dir, "FROM downloads ORDER BY stamp"):
        chains[row["state"], row["data_year"]].append(row["table_name"])

    expected = {}
    for (state, _), chain in chains.items():
        for earlier, later in itertools.combinations(chain, 2):
            a = contents[state, earlier]
            b = contents[state, later]
            is_exact = a == b or not a or not b
            expected[state, earlier, later] = (
                float(a == b)
                if is_exact
                else pytest.approx(len(a & b) / len(a | b), abs=0.04)
            )
    actual = estimates.approx_snapshot_similarity(spark, data_dir).collect()
    assert {row[:3]: row.similarity for row in actual} == expected
