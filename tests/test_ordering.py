import itertools
import random

import pytest

from milepost.operators.ordering import (
    assign_range_blocks,
    add_row_numbers,
    add_running_maxima,
    add_running_sums,
)
from tests.compare import rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = spark.range(500).selectExpr("id * 37 % 500 AS value")
    numbered = add_row_numbers(values, ["value"], "number", first=2**40)
    assert rows(numbered) == [(2**40 + value, value) for value in range(500)]


def test_add_row_numbers_handles_empty_input(spark):
    assert add_row_numbers(spark.range(0), ["id"], "number").collect() == []


@pytest.mark.parametrize(
    ("running", "fold"), [(add_running_sums, sum), (add_running_maxima, max)]
)
def test_running_aggregates_accumulate_across_blocks_of_skewed_key(
    spark, running, fold
):
    rng = random.Random(3)
    data = [
        (rng.choice("aaaab"), n, rng.choice([None, None, *range(-n, n, 7)]))
        for n in range(300)
    ]
    blocks = assign_range_blocks(
        spark.createDataFrame(data, "key string, n int, x int"), ["key"], ["n"]
    )
    assert blocks.filter("key = 'a'").select("_block").distinct().count() > 3

    expected = []
    for _, group in itertools.groupby(
        sorted(data, key=lambda row: row[:2]), lambda row: row[0]
    ):
        seen = []
        for key, n, x in group:
            seen += [] if x is None else [x]
            expected.append((key, n, fold(seen) if seen else None))
    assert (
        rows(running(blocks, ["key"], ["n"], {"so_far": "x"}), "key", "n", "so_far")
        == expected
    )
