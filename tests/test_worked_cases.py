"""Tests for report jobs on small datasets with manually calculated expected rows."""

import json
import math

from milepost.jobs import JOBS
from milepost.model import (
    GEOGRAPHY_TABLE,
    GEOJSON_SCHEMAS_TABLE,
    READINGS_TABLE,
    SHAPES,
)
from tests.compare import rows
from tests.lakes import download_name, metadata_name, parse_timestamp, make_segment


def test_symmetric_row_diff_counts_both_sides_and_distinguishes_null_from_empty(
    spark, lake
):
    lake.snapshot(
        metadata_name(1),
        [make_segment("a"), make_segment("a"), make_segment("b"), make_segment("same")],
    )
    lake.snapshot(
        metadata_name(2),
        [make_segment("same"), make_segment("a"), make_segment("b", bounding_box=[])],
    )
    lake.snapshot(metadata_name(3), [make_segment("other columns")], columns=["tmc"])
    result = JOBS["row_diff_symmetric"](spark, lake.write())
    assert rows(result, "tmc", "bounding_box", "n_previous", "n_current") == [
        ("a", None, 2, 1),
        ("b", None, 1, 0),
        ("b", [], 0, 1),
    ]


def test_preflight_reports_all_problems_per_snapshot(spark, lake):
    lake.road_catalog().add(
        GEOGRAPHY_TABLE, {"state": "nj", "state_code": "100"}, {"state": "zz"}
    )
    lake.table("ny", "t_2020_v20210101000000", ["a"])
    lake.table("nj", "t_2020_v20210101000000", ["a"])
    lake.table("zz", "t_2020_v20210230000000")
    result = JOBS["load_preflight"](spark, lake.write())
    assert rows(result, "state", "problem", "geography_version") == [
        ("nj", "SEVERAL_STATE_CODES", "100"),
        ("zz", "BAD_STAMP", None),
        ("zz", "NO_COLUMNS", None),
        ("zz", "NO_STATE_CODE", None),
    ]


def test_column_profiles_report_exact_counts_and_finite_min_max(spark, lake):
    records = [("a", 2.0), ("a", 2.0), ("A", math.nan), ("", -1.0), (None, math.inf)]
    lake.chain(
        [make_segment(tmc, miles=miles) for tmc, miles in records],
        [],
        columns=["tmc", "miles"],
    )
    assert [row[2:] for row in rows(JOBS["column_profiles"](spark, lake.write()))] == [
        ("miles", 5, 0, 4, -1.0, 2.0, None, None),
        ("tmc", 5, 1, 3, None, None, "", "a"),
        ("miles", 0, 0, 0, None, None, None, None),
        ("tmc", 0, 0, 0, None, None, None, None),
    ]


def test_cross_state_segments_compares_latest_downloads(spark, lake):
    lake.chain(
        [make_segment("gone")],
        [make_segment("a", miles=1.0), make_segment("b"), make_segment("own")] * 2,
    )
    lake.chain(
        [make_segment("a", miles=math.inf), make_segment("b"), make_segment("gone")],
        state="nj",
    )
    assert rows(JOBS["cross_state_segments"](spark, lake.write())) == [
        (2020, "a", ["nj", "ny"], False, 1.0, 1.0),
        (2020, "b", ["nj", "ny"], True, None, None),
    ]


def test_reconciliation_uses_latest_valid_shape_per_tmc(spark, lake):
    lake.chain([make_segment(tmc, road="R", miles=2.0) for tmc in "abcd"])
    shapes = [
        ("a", {"road": "X"}),
        ("a", {"miles": 2}),
        ("b", {"road": "r"}),
        ("c", {"miles": "3"}),
    ]
    for shape_id, (tmc, properties) in enumerate(
        [*shapes, ("d", "invalid"), ("e", None)]
    ):
        text = json.dumps(
            {"type": "Feature", "properties": properties, "geometry": None}
        )
        layer = {"state": "ny", "data_year": 2020, "geojson_type": "Feature"}
        lake.add(SHAPES, layer | {"shape_id": shape_id, "tmc": tmc, "geojson": text})
    assert rows(
        JOBS["shape_reconciliation"](spark, lake.write()), "tmc", "shape_id", "status"
    ) == [
        ("a", 1, "AGREES"),
        ("b", 2, "DIFFERS"),
        ("c", 3, "AGREES"),
        ("d", None, "NO_SHAPE"),
        ("e", 5, "NO_SEGMENT"),
    ]


def test_coverage_counts_distinct_segments_and_all_orphan_rows(spark, lake):
    lake.chain(
        [
            make_segment("a", miles=1.5),
            make_segment("b", miles=math.nan),
            make_segment("c", miles=9.0),
        ]
    )
    for tmc, year in [
        *((tmc, 2020) for tmc in ["a", "a", "b", "A", "A", None]),
        ("a", 2021),
    ]:
        lake.add(
            READINGS_TABLE,
            {
                "state": "ny",
                "tmc": tmc,
                "measured_at": parse_timestamp(f"{year}-01-01"),
            },
        )
    assert rows(JOBS["travel_time_coverage"](spark, lake.write())) == [
        ("ny", 2020, 3, 2, 1.5, 1, 2),
        ("ny", 2021, 0, 0, 0.0, 1, 1),
    ]


def test_year_over_year_handles_missing_years_and_empty_downloads(spark, lake):
    lake.chain(
        [make_segment("kept"), make_segment("resized"), make_segment("old", miles=2.0)],
        year=2015,
    )
    lake.chain(
        [
            make_segment("kept"),
            make_segment("resized", miles=1),
            make_segment("new", miles=4),
        ],
        year=2018,
    )
    lake.chain([make_segment("kept")], [], year=2019)
    assert rows(JOBS["year_over_year_segments"](spark, lake.write())) == [
        ("ny", 2018, 2015, 1, 1, 2, 1, 4.0, 2.0),
        ("ny", 2019, 2018, 0, 3, 0, 0, 0.0, 5.0),
    ]


def test_copies_are_compared_with_their_snapshot_as_multisets(spark, lake):
    name = lake.snapshot(
        download_name(1), [make_segment("a"), make_segment("a"), make_segment("b")]
    )
    lake.snapshot(
        f"{name}_bak",
        [make_segment("b"), make_segment("a"), make_segment("c"), make_segment("c")],
    )
    lake.snapshot(f"{name}_empty")
    assert rows(JOBS["verify_snapshot_copies"](spark, lake.write())) == [
        ("ny", f"{name}_bak", name, 1, 2),
        ("ny", f"{name}_empty", name, 3, 0),
    ]


def test_similarity_returns_each_snapshot_pair_once_across_multiple_blocks(spark, lake):
    names = [f"tmc_identification_2020_v{i:03d}" for i in range(70)]
    for i, name in enumerate(names):
        lake.snapshot(name, [make_segment(str(n)) for n in range(i + 1)])
    result = JOBS["approx_snapshot_similarity"](spark, lake.write())
    assert rows(result, "earlier_table", "later_table", "similarity") == [
        (names[a], names[b], (a + 1) / (b + 1))
        for a in range(70)
        for b in range(a + 1, 70)
    ]
