import itertools
import random
from collections import defaultdict

import pytest

from milepost.operators import key_discovery
from milepost.plans.quality import candidate_keys
from milepost.sources.lake import Lake
from tests.compare import rows, run_sql
from tests.lakes import make_segment


def brute_force_keys(data_dir, max_width):
    rows_by_snapshot = defaultdict(set)
    declared_columns = {}
    query = "FROM download_rows JOIN downloads USING (state, table_name, is_latest) WHERE is_latest"
    for row in run_sql(data_dir, f"SELECT state, table_name, names, content {query}"):
        snapshot = row["state"], row["table_name"]
        rows_by_snapshot[snapshot].add(
            tuple((name, repr(value)) for name, value in row["content"].items())
        )
        declared_columns[snapshot] = sorted(set(row["names"]) & set(row["content"]))

    results = []
    for snapshot, distinct_rows in rows_by_snapshot.items():
        minimal_keys, records = [], [dict(content) for content in distinct_rows]
        for width in range(1, max_width + 1):
            for columns in itertools.combinations(declared_columns[snapshot], width):
                if len(records) > 1 and not any(
                    key <= set(columns) for key in minimal_keys
                ):
                    if len(
                        {tuple(row[name] for name in columns) for row in records}
                    ) == len(records):
                        minimal_keys.append(set(columns))
                        results.append(
                            (*snapshot, ",".join(columns), width, len(records))
                        )
    return sorted(results)


def test_candidate_keys_match_brute_force_search(spark, any_lake):
    assert rows(candidate_keys(spark, any_lake)) == brute_force_keys(any_lake, 3)


@pytest.mark.parametrize("chunk_rows", [1, 7])
def test_candidate_keys_are_independent_of_chunk_size(spark, lake, chunk_rows):
    rng = random.Random(chunk_rows)
    columns = ["tmc", "road", "lanes", "f_system", "aadt", "miles"]
    segments = [
        make_segment(
            str(n // 2),
            road=str(n % 2),
            lanes=n % 3,
            f_system=n % 5,
            aadt=rng.randrange(400),
        )
        for n in range(30)
    ]
    lake.chain(segments * 2, columns=columns)
    lake.chain([make_segment("alone")] * 3, columns=columns, year=2021)
    downloads = Lake(spark, lake.write()).downloads(with_columns=True)

    actual = rows(
        key_discovery.candidate_keys(downloads, downloads.latest, 3, chunk_rows)
    )
    assert actual == brute_force_keys(lake.write(), 3)
    assert {"road,tmc", "f_system,lanes,road"} <= {key for _, _, key, _, _ in actual}


def test_detects_single_duplicate_key_among_many_rows(spark, lake):
    segments = [make_segment(str(n), aadt=n, lanes=1) for n in range(20_000)]
    lake.chain(
        [*segments, make_segment("7", aadt=-1, lanes=2)],
        columns=["tmc", "aadt", "lanes"],
    )
    keys_df = candidate_keys(spark, lake.write(), max_width=5)
    assert rows(keys_df, "key_columns") == [("aadt",), ("lanes,tmc",)]
