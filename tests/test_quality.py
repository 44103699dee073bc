import json
import math

import pytest

from milepost import sql_forms
from milepost.model import (
    COLUMNS_TABLE,
    GEOGRAPHY_TABLE,
    LISTING_TABLE,
    METADATA,
    SHAPES,
)
from milepost.plans import metadata, quality
from milepost.sources.store import TableStore
from tests.compare import assert_matches_sql, by_key, rows
from tests.failures import fail_at_commit
from tests.lakes import download_name, metadata_name, make_segment


def test_constraint_rules_load_from_json_file(spark, lake, tmp_path):
    keys = [
        ("a|b", "c"),
        ("a|b", "c"),
        ("a", "b|c"),
        ("a", "b|c"),
        ("x|y", "z"),
        ("x", "y|z"),
    ]
    lake.add(
        GEOGRAPHY_TABLE,
        *({"state": s, "county": c} for s, c in [*keys, ("a", None), ("a", None)]),
    )
    lake.add(
        SHAPES,
        *(
            {"shape_id": n, "geojson_type": t}
            for n, t in enumerate(["Point", "Circle", None])
        ),
    )
    rules = [
        {
            "kind": "unique",
            "name": "county",
            "tables": [GEOGRAPHY_TABLE],
            "columns": ["state", "county"],
        },
        {
            "kind": "not_null",
            "name": "named",
            "tables": [GEOGRAPHY_TABLE],
            "column": "county",
        },
        {
            "kind": "not_null",
            "name": "holds",
            "tables": [GEOGRAPHY_TABLE],
            "column": "state",
        },
        {
            "kind": "allowed_values",
            "name": "form",
            "table": SHAPES,
            "column": "geojson_type",
            "values": ["Point"],
        },
    ]
    path = tmp_path / "rules.json"
    path.write_text(json.dumps(rules))

    violations = quality.constraint_violations(spark, lake.write(), str(path))
    assert rows(violations) == [
        ("county", "a|b|c", 4),
        ("form", "Circle", 1),
        ("named", "", 2),
    ]


def test_invalid_row_is_quarantined_once_with_all_violations(spark, lake, location):
    declared_columns = [
        ("tmc", "character(2) NOT NULL"),
        ("road", "character varying(2)"),
        ("aadt", "smallint"),
    ]
    lake.snapshot(
        download_name(1),
        [make_segment("😀é", road="ab", aadt=-32768)],
        declared_columns,
    )
    invalid_row = make_segment(None, road="ab ", aadt=32768)
    lake.snapshot(
        download_name(2), [invalid_row, invalid_row, make_segment("a")], ["tmc", "road"]
    )
    counts = quality.validate_rows_against_schema(spark, lake.write(), location)

    expected = [("road", "length", 2), ("tmc", "length", 1), ("tmc", "required", 2)]
    assert rows(counts, "column_name", "rule", "n_rows") == expected
    quarantined = TableStore(spark, location).read(quality.QUARANTINED_ROWS)
    assert rows(quarantined, "tmc", "violations.rule") == [
        *[(None, ["required", "length"])] * 2,
        ("a", ["length"]),
    ]


def test_drift_distance_ignores_sample_size_and_non_finite_values(spark, lake):
    lengths = [
        [1.0, 2.0, 3.0],
        [1.0, 2.0, 3.0] * 7 + [math.nan, math.inf],
        [3.0, 4.0],
        [],
    ]
    lake.chain(
        *([make_segment("a", miles=miles) for miles in sample] for sample in lengths)
    )
    drift = quality.column_distribution_drift(spark, lake.write(), ["miles"])
    distances = [distance for _, distance in rows(drift, "table_name", "distance")]
    assert distances == [0.0, pytest.approx(2 / 3), None]


@pytest.mark.usefixtures("many_partitions")
def test_drift_distance_is_exact_when_snapshot_pair_spans_partitions(spark, lake):
    lake.chain(
        *(
            [make_segment("a", miles=n * scale) for n in range(400)]
            for scale in (1.0, 1.609)
        )
    )
    result = quality.column_distribution_drift(spark, lake.write())
    assert_matches_sql(
        result, lake.write(), sql_forms.load("column_distribution_drift")
    )


def test_row_counts_exactly_at_thresholds_are_not_anomalies(spark, lake):
    row_counts = [4, 0, 1, 2, 4, 4, 6, 7]
    lake.chain(*([make_segment("a")] * count for count in row_counts))
    result = quality.snapshot_volume_anomalies(spark, lake.write())
    assert set(
        rows(result.filter("status != 'NORMAL'"), "n_rows", "chain_median", "status")
    ) == {
        (0, 4.0, "EMPTY"),
        (1, 4.0, "SHRUNK"),
        (7, 4.0, "SWOLLEN"),
    }


def test_cached_snapshot_is_reconciled_against_download_as_of_build_time(spark, lake):
    downloaded = [
        make_segment("same", road="x"),
        make_segment("other", road="x"),
        make_segment("missed"),
    ]
    base_table = lake.snapshot(download_name(2), downloaded)
    lake.snapshot(download_name(4))
    cached = [
        make_segment("same", road="x"),
        make_segment("other"),
        make_segment("extra"),
        make_segment(None),
    ]
    for build_day, segments in [(1, cached), (2, cached), (3, [])]:
        lake.snapshot(metadata_name(build_day), segments)
    assert [
        row[2:] for row in rows(metadata.metadata_reconciliation(spark, lake.write()))
    ] == [
        (None, None, None, None, None),
        (base_table, 1, 1, 1, 1),
        (base_table, 0, 3, 0, 0),
    ]


def test_unchanged_download_does_not_invalidate_cache(spark, lake):
    for year, latest_rows in [
        (2019, [make_segment("a")]),
        (2020, [make_segment("a"), make_segment("a")]),
    ]:
        lake.chain([make_segment("a")], [make_segment("a")], latest_rows, year=year)
        lake.snapshot(metadata_name(1, year))
    lake.chain([], year=2021)
    result = metadata.stale_metadata_snapshots(spark, lake.write())
    assert by_key(result, "data_year", "status", "first_missed") == {
        2019: ("CURRENT", None),
        2020: ("STALE", download_name(3)),
        2021: ("MISSING", download_name(1, 2021)),
    }


def test_metadata_build_is_atomic_and_preserves_earlier_snapshots(
    spark, lake, location
):
    def build(timestamp):
        return rows(
            metadata.build_segment_metadata(spark, lake.write(), location, timestamp),
            "tmc",
        )

    lake.road_catalog().chain([make_segment("a")])
    assert build("20210105000000") == [("a",)]
    lake.snapshot(download_name(6), [make_segment("b")])
    with fail_at_commit(1):
        build("20210106000000")
    assert build("20210105000000") == [("a",)]
    assert build("20210107000000") == [("b",)]

    store = TableStore(spark, location)
    expected = {metadata_name(5): "a", metadata_name(7): "b"}
    assert by_key(store.read(METADATA.name), "table_name", "tmc") == expected
    assert rows(store.read(LISTING_TABLE), "table_name") == [
        (name,) for name in expected
    ]
    bbox_columns = store.read(COLUMNS_TABLE).filter("column_name = 'bounding_box'")
    column_types = by_key(bbox_columns, "table_name", "column_type")
    assert column_types == dict.fromkeys(expected, "double precision[]")
    with pytest.raises(ValueError):
        build("2021017000000")
