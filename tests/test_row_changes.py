import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.functions.values import fingerprint
from milepost.model import (
    DATA_CHANGED,
    INITIAL_VERSION,
    SCHEMA_CHANGED,
    UNCHANGED,
    DatasetFamily,
)
from milepost.operators import archive, row_changes
from milepost.operators.chains import discover_snapshots, link_versions
from milepost.operators.stack import comparable_rows, stack_snapshots
from milepost.plans import versions
from milepost.sources.lake import Lake
from milepost.sources.store import TableStore
from tests.compare import by_key, rows
from tests.lakes import DEFAULT_COLUMNS, download_name, parse_timestamp, make_segment

A = make_segment("a", miles=1.0)
B = make_segment("b", miles=math.nan)
C = make_segment("b", miles=2.0)
# Each case is (rows before, rows after, default label, symmetric label that counts added rows).
CASES = {
    "reordered": ([A, B], [B, A], UNCHANGED, UNCHANGED),
    "downloaded later": (
        [A],
        [A | {"download_timestamp": parse_timestamp("2021-01-02")}],
        UNCHANGED,
        UNCHANGED,
    ),
    "negative zero": (
        [make_segment("a", miles=0.0)],
        [make_segment("a", miles=-0.0)],
        UNCHANGED,
        UNCHANGED,
    ),
    "both empty": ([], [], UNCHANGED, UNCHANGED),
    "appended": ([A], [A, B], UNCHANGED, DATA_CHANGED),
    "repeat added": ([A], [A, A], UNCHANGED, DATA_CHANGED),
    "filled": ([], [A], UNCHANGED, DATA_CHANGED),
    "deleted": ([A, B], [A], DATA_CHANGED, DATA_CHANGED),
    "updated": ([A, B], [A, C], DATA_CHANGED, DATA_CHANGED),
    "repeat removed": ([A, A], [A], DATA_CHANGED, DATA_CHANGED),
    "repeats swapped": ([A, A], [B, B], DATA_CHANGED, DATA_CHANGED),
    "emptied": ([A], [], DATA_CHANGED, DATA_CHANGED),
    "null moved": (
        [make_segment("x")],
        [make_segment(None, road="x")],
        DATA_CHANGED,
        DATA_CHANGED,
    ),
    "letter moved": (
        [make_segment("ab", road="c")],
        [make_segment("a", road="bc")],
        DATA_CHANGED,
        DATA_CHANGED,
    ),
    "null emptied": (
        [make_segment("a")],
        [make_segment("a", road="")],
        DATA_CHANGED,
        DATA_CHANGED,
    ),
}


@pytest.mark.parametrize("symmetric", [False, True])
def test_classify_versions_assigns_expected_labels(spark, lake, symmetric):
    expected, case_by_table = {}, {}
    for year, (case, (before, after, *labels)) in enumerate(CASES.items(), start=2000):
        first, second = lake.chain(before, after, year=year)
        case_by_table |= {first: f"before {case}", second: case}
        expected |= {f"before {case}": INITIAL_VERSION, case: labels[symmetric]}

    label_by_table = by_key(
        versions.classify_versions(spark, lake.write(), symmetric),
        "table_name",
        "label",
    )
    assert {
        case_by_table[name]: label for name, label in label_by_table.items()
    } == expected


def test_schema_change_detection_compares_only_column_names(spark, lake):
    lake.snapshot(download_name(1), [A], ["tmc", "miles", "download_timestamp"])
    lake.snapshot(
        download_name(2), [A], ["download_timestamp", ("miles", "real NOT NULL"), "tmc"]
    )
    lake.snapshot(download_name(3), [A], ["tmc", "miles"])
    lake.snapshot(download_name(4), [], ["tmc", "Miles"])
    labelled = rows(
        versions.classify_versions(spark, lake.write()), "table_name", "label"
    )
    assert [label for _, label in labelled] == [
        INITIAL_VERSION,
        UNCHANGED,
        *[SCHEMA_CHANGED] * 2,
    ]


def test_shared_column_diff_ignores_renamed_columns(spark, lake):
    lake.snapshot(download_name(1), [make_segment("a", zip="1")], ["tmc", "zip"])
    lake.snapshot(
        download_name(2), [make_segment("a", postal_code="1")], ["tmc", "postal_code"]
    )
    lake.snapshot(download_name(3), [make_segment(None, road="r")] * 3, ["road"])
    diff = versions.shared_column_diff(spark, lake.write())
    assert rows(diff, "shared_columns", "n_removed", "n_added") == [
        ([], 0, 2),
        (["tmc"], 0, 0),
    ]


def test_rollback_is_duplicate_but_latest_snapshot_is_never_droppable(spark, lake):
    first, changed, rollback, latest = lake.chain([A, B], [A, A, B], [B, A], [A, B])
    wider = lake.snapshot(download_name(1, 2021), [A, B], [*DEFAULT_COLUMNS, "zip"])
    duplicates = versions.duplicate_snapshots(spark, lake.write())
    assert by_key(
        duplicates, "table_name", "same_as", "n_identical", "is_droppable"
    ) == {
        first: (first, 3, False),
        changed: (changed, 1, False),
        rollback: (first, 3, True),
        latest: (first, 3, False),
        wider: (wider, 1, False),
    }


@pytest.mark.parametrize(
    ("one", "other", "are_equal"),
    [
        ("map('a', 1, 'b', NULL)", "map('b', NULL, 'a', 1)", True),
        ("map('a', 1, 'b', NULL)", "map('a', NULL, 'b', 1)", False),
        ("map('a', 1, 'b', NULL)", "map('a', 1)", False),
        (
            "array(struct(map(1, 'x', 2, 'y') AS m))",
            "array(struct(map(2, 'y', 1, 'x') AS m))",
            True,
        ),
        ("array(array(1), array(2, 3))", "array(array(1, 2), array(3))", False),
        ("array(1, NULL)", "array(NULL, 1)", False),
        ("array(44Y, NULL)", "array(NULL, 44Y)", False),
        ("array(',', NULL)", "array(NULL, ',')", False),
        (
            "array(0D, NULL, double('nan'))",
            "array(double('-0.0'), NULL, double('nan'))",
            True,
        ),
        ("slice(array(1), 2, 1)", "NULL", False),
        ("struct(int(NULL) AS x)", "NULL", False),
        (
            """parse_json('{"a": [1], "b": 2}')""",
            """parse_json('{"b":2,"a":[1]}')""",
            True,
        ),
        ("parse_json('[1, 2]')", "parse_json('[2, 1]')", False),
    ],
)
def test_nested_values_compare_by_value(spark, one, other, are_equal):
    df = comparable_rows(
        spark.range(2).selectExpr(f"IF(id = 0, {one}, {other}) AS `the.value`")
    )
    assert df.select(*fingerprint(df.schema)).distinct().count() == (
        1 if are_equal else 2
    )


def test_valid_json_compares_by_value_and_malformed_json_as_raw_text(spark):
    texts = [
        '{"a": 1, "b": null}',
        '{"b":null,"a":1}',
        '{"a": 1}',
        "{broken",
        "{ broken",
        None,
    ]
    df = spark.createDataFrame([(text,) for text in texts], "doc string")
    assert (
        comparable_rows(df, json_columns=["doc"]).distinct().count() == len(texts) - 1
    )


ROW = st.tuples(st.sampled_from([None, "", "a"]), st.sampled_from([None, 0, 1]))


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(ROW, max_size=8), min_size=6, max_size=9))
def test_custom_dataset_family_snapshots_are_compared_as_multisets(spark, chain):
    names = [f"counts_2020_v{version}" for version in range(len(chain))]
    listing = spark.createDataFrame(
        [("ny", n) for n in names], "table_schema string, table_name string"
    )
    stacked = spark.createDataFrame(
        [
            ("ny", name, *row)
            for name, snapshot_rows in zip(names, chain)
            for row in snapshot_rows
        ],
        "table_schema string, table_name string, site string, total int",
    )
    family = DatasetFamily("counts", "COUNTS", "IN_HOUSE")
    (stack,) = stack_snapshots(
        link_versions(discover_snapshots(listing)), {family: stacked}
    )

    change_counts = by_key(
        row_changes.count_changes(stack, stack.pairs),
        "table_name",
        "n_removed",
        "n_added",
    )
    multisets = [Counter(snapshot_rows) for snapshot_rows in chain]
    assert change_counts == {
        name: ((old - new).total(), (new - old).total())
        for name, old, new in zip(names[1:], multisets, multisets[1:])
    }


def test_long_chain_is_diffed_pairwise_across_groups_and_schema_changes(spark, lake):
    rng, expected, previous = random.Random(6), [], None
    for day in range(1, 28):
        tmc_counts = Counter(rng.choices("abc", k=rng.randrange(6)))
        columns = ["tmc", "road"] if day in (4, 9, 17, 18) else ["tmc"]
        name = lake.snapshot(
            download_name(day), map(make_segment, tmc_counts.elements()), columns
        )
        if previous and previous[1] == columns:
            expected += [
                (name, *removed)
                for removed in sorted((previous[0] - tmc_counts).items())
            ]
        previous = tmc_counts, columns
    removed_rows = versions.row_diff(spark, lake.write())
    assert rows(removed_rows, "table_name", "tmc", "n_removed") == expected


def test_archive_stores_only_deltas_and_restores_every_snapshot(spark, lake, location):
    chain = [[A, A, C], [A, A, C], [A], [], [C] * 25_000]
    names = lake.chain(*chain)
    summary = versions.snapshot_delta_archive(spark, lake.write(), location)

    assert by_key(summary, "table_name", "n_rows") == dict(zip(names, map(len, chain)))
    assert TableStore(spark, location).read(versions.ARCHIVE_CHANGES).count() == 6
    for name, original in zip(names, chain):
        restored = versions.restore_archived_snapshot(spark, location, "ny", name)
        assert rows(restored, "tmc", "miles") == [
            (row["tmc"], row["miles"]) for row in original
        ]


def test_corrupted_archive_fails_verification(spark, lake):
    lake.chain([A, C], [A])
    stack = Lake(spark, lake.write()).downloads()
    without_removals = archive.build_archive_changes(stack).filter("change > 0")
    restored = archive.restore_snapshots(
        archive.build_archive_index(stack), without_removals
    )
    with pytest.raises(archive.ArchiveMismatchError, match="1 snapshots"):
        archive.verify_restored(stack, restored)
