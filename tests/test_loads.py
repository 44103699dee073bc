import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from milepost import sql_forms
from milepost.model import (
    DESCRIPTORS_TABLE,
    GEOGRAPHY_TABLE,
    READINGS_TABLE,
    SHAPES,
    SOURCES_TABLE,
    VIEWS_TABLE,
)
from milepost.plans import loads, quality, versions
from milepost.plans.refresh import RefreshRun, catalog_refresh
from milepost.sources.store import TableStore
from tests.compare import assert_matches_sql, by_key, rows
from tests.failures import fail_at_commit
from tests.lakes import (
    parse_date,
    download_name,
    metadata_name,
    parse_timestamp,
    make_segment,
)

POINT = '{"type": "Point", "coordinates": [1, 2]}'


def test_load_creates_one_view_per_snapshot_and_appends_on_rerun(spark, lake, location):
    lake.road_catalog().add(VIEWS_TABLE, {"id": 70, "source_id": 1})
    for name in (
        metadata_name(1, 2017),
        metadata_name(2, 2017),
        metadata_name(3, 2020),
    ):
        lake.snapshot(name, [make_segment("a")])
    views = loads.load_metadata_views(spark, lake.write(), location)

    assert rows(views, "id", "version") == [(71, "0"), (72, "0"), (73, "1")]
    assert views.filter("id = 72").first().asDict() == {
        "id": 72,
        "source_id": 4,
        "data_type": "TABULAR",
        "interval_version": "YEAR",
        "geography_version": "36",
        "version": "0",
        "source_url": None,
        "publisher": "IN_HOUSE",
        "data_table": '"ny".tmc_metadata_2017_v20210102000000',
        "download_url": None,
        "tiles_url": None,
        "start_date": parse_date("2017-01-01"),
        "end_date": parse_date("2017-12-31"),
        "last_updated": parse_timestamp("2021-01-02"),
        "statistics": '{"previous_version_comparison":"UNCHANGED"}',
    }
    loads.load_metadata_views(spark, lake.write(), location)
    assert rows(TableStore(spark, location).read(VIEWS_TABLE), "id") == [
        (n,) for n in range(70, 77)
    ]


def test_invalid_snapshot_aborts_load_and_is_reported(spark, lake, location, caplog):
    lake.road_catalog().snapshot(download_name(1))
    lake.snapshot(download_name(32))
    lake.snapshot(download_name(2), state="zz")

    assert loads.load_identification_views(spark, lake.write(), location).isEmpty()
    store = TableStore(spark, location)
    assert not store.has(VIEWS_TABLE)
    assert by_key(store.read(loads.REFUSED_LOADS), "table_name", "problem") == {
        download_name(32): "BAD_STAMP",
        download_name(2): "NO_STATE_CODE",
    }
    assert f"zz.{download_name(2)}" in caplog.text


def test_strict_load_raises_on_missing_source(spark, lake):
    lake.snapshot(download_name(1))
    with pytest.raises(loads.LoadRefusedError, match="NO_SOURCE"):
        loads.load_identification_views(spark, lake.write(), strict=True)


def test_incremental_load_does_not_duplicate_views(spark, lake, location):
    first, second = lake.road_catalog().chain([make_segment("a")], [])
    lake.snapshot(download_name(32), state="nj")
    lake.add(VIEWS_TABLE, {"id": 1, "source_id": 2, "data_table": f'ny."{first}"'})
    lake.add(
        VIEWS_TABLE, {"id": 2, "source_id": 2, "data_table": f"nj.{download_name(32)}"}
    )
    lake.add(VIEWS_TABLE, {"id": 3, "source_id": 4, "data_table": f'"ny".{second}'})

    def load():
        return rows(
            loads.load_views_incremental(spark, lake.write(), location), "id", "label"
        )

    with fail_at_commit(1):
        load()
    assert load() == [(4, "DATA_CHANGED")]
    assert load() == []
    lake.snapshot(download_name(3), [make_segment("b")])
    assert load() == [(5, "UNCHANGED")]
    assert (
        by_key(TableStore(spark, location).read(VIEWS_TABLE), "id", "publisher")[5]
        == "UPSTREAM"
    )


def test_late_arriving_readings_upsert_monthly_views(spark, lake, location):
    def make_reading(measured_at, state="ny"):
        return {
            "tmc": "a",
            "state": state,
            "measured_at": measured_at and parse_timestamp(measured_at),
        }

    lake.road_catalog().add(
        READINGS_TABLE,
        make_reading("2020-02-29"),
        make_reading(None),
        make_reading("2020-01-01", "zz"),
    )
    loads.load_travel_time_views(spark, lake.write(), location)
    lake.add(
        READINGS_TABLE,
        make_reading("2020-02-29"),
        make_reading("2020-02-01"),
        make_reading("2020-01-31"),
    )
    views = loads.load_travel_time_views(spark, lake.write(), location)

    assert rows(views, "id", "interval_version", "n_rows") == [
        (1, "2020-02", 3),
        (2, "2020-01", 1),
    ]
    store = TableStore(spark, location)
    stats_by_id = by_key(store.read(VIEWS_TABLE), "id", "statistics")
    assert json.loads(stats_by_id[1]) == {
        "n_rows": 3,
        "n_codes": 1,
        "n_readings": 2,
        "n_days": 2,
    }
    assert len(stats_by_id) == 2
    rejected = store.read(loads.REJECTED_READINGS)
    assert by_key(rejected, "rejection", "n_rows") == {"NO_TIME": 1, "NO_STATE_CODE": 1}


def test_shape_layers_load_only_when_source_exists(spark, lake, location):
    shape = {
        "state": "ny",
        "data_year": 2020,
        "geojson_type": "Point",
        "geojson": POINT,
    }
    lake.add(SHAPES, shape | {"shape_id": 1}, shape | {"shape_id": 2, "data_year": 0})
    assert loads.load_shape_views(spark, lake.write(), location).isEmpty()
    assert TableStore(spark, location).version == 0

    views = loads.load_shape_views(spark, lake.road_catalog().write(), location)
    assert rows(views, "id", "data_table", "n_valid") == [(1, '"ny".shapes_2020', 1)]
    rejected = rows(
        TableStore(spark, location).read(loads.REJECTED_SHAPES), "shape_id", "rejection"
    )
    assert rejected == [(2, "BAD_YEAR")]


def test_refresh_interrupted_at_every_stage_matches_uninterrupted_run(
    spark, samples, location
):
    data_dir = str(samples / "sf0.001")
    for _ in range(4):
        with fail_at_commit(2):
            catalog_refresh(spark, data_dir, location)
    with fail_at_commit(1, after=True):
        catalog_refresh(spark, data_dir, location)

    result = catalog_refresh(spark, data_dir, location)
    assert_matches_sql(result, data_dir, sql_forms.load("catalog_refresh"))
    assert (
        TableStore(spark, location).version == 6
    )  # Five stage commits plus the completion commit


def test_refresh_continues_after_refused_load(spark, lake, location):
    lake.road_catalog().add(DESCRIPTORS_TABLE, {"descriptor_id": 1, "name": "new"})
    lake.snapshot(download_name(32))
    lake.snapshot(metadata_name(1))
    summary = catalog_refresh(
        spark, lake.write(), location, schema_name="ny", run_id="monday"
    )

    summary_by_name = by_key(summary, "name", "is_new", "n_appended", "is_filled")
    assert summary_by_name["ROADS:TMC_IDENTIFICATION"] == (False, 0, False)
    assert summary_by_name["ROADS:TMC_METADATA"] == (False, 1, True)
    assert summary_by_name["new"] == (True, 0, False)
    outcomes = RefreshRun(TableStore(spark, location), "monday").outcomes
    unfinished = [
        stage for stage, outcome in outcomes.items() if not outcome["finished"]
    ]
    assert unfinished == ["load_tmc_identification"]
    assert "BAD_STAMP" in outcomes["load_tmc_identification"]["report"]


@pytest.mark.parametrize("run_id", [None, "monday"])
def test_refresh_backfills_metadata_after_input_is_fixed(spark, lake, location, run_id):
    def refresh():
        summary = catalog_refresh(spark, lake.write(), location, "zz", run_id)
        return by_key(summary, "name", "n_appended", "is_filled")[
            "ROADS:TMC_IDENTIFICATION"
        ]

    lake.road_catalog().snapshot(download_name(1), state="zz")
    assert refresh() == (0, False)
    lake.add(GEOGRAPHY_TABLE, {"state": "zz", "state_code": "99"})
    assert refresh() == (1, True)


def test_subsequent_refresh_ingests_new_sources_and_columns(spark, lake, location):
    catalog_refresh(spark, lake.road_catalog().write(), location)
    lake.add(SOURCES_TABLE, {"id": 9, "name": "bridges"})
    lake.add(VIEWS_TABLE, {"id": 1, "source_id": 9, "data_table": "zy.bridges"})
    lake.table("zy", "bridges", ["span"], listed=False)
    summary = catalog_refresh(spark, lake.write(), location)
    assert by_key(summary, "name", "n_views", "is_filled")["bridges"] == (1, True)


@pytest.mark.parametrize("column", ["speed_limit", "state", "max. speed"])
def test_detects_changes_in_column_added_by_schema_evolution(spark, lake, column):
    names = lake.road_catalog().chain([], [], [], columns=["tmc", column])
    data_dir = lake.write()
    data = {
        "table_schema": ["ny"] * 3,
        "table_name": names,
        "tmc": ["a"] * 3,
        column: [55, 65, 65],
    }
    pq.write_table(
        pa.table(data), lake.root / "tmc_identification.parquet" / "part-new.parquet"
    )

    loaded = rows(loads.load_views_incremental(spark, data_dir), "id", "label")
    assert loaded == [(1, "INITIAL_VERSION"), (2, "DATA_CHANGED"), (3, "UNCHANGED")]
    assert [row[-2:] for row in versions.row_diff(spark, data_dir).collect()] == [
        (55, 1)
    ]


def test_logs_declared_column_missing_from_all_files(spark, lake, caplog):
    lake.chain([make_segment("a")], columns=["tmc", "speed_limit"])
    versions.classify_versions(spark, lake.write())
    assert "'speed_limit' is in no file" in caplog.text


def test_constraints_are_checked_against_stored_catalog(spark, lake, location):
    lake.road_catalog().snapshot(download_name(1))
    loads.load_identification_views(spark, lake.write(), location)
    store = TableStore(spark, location)
    store.publish(
        SOURCES_TABLE, store.read(VIEWS_TABLE).selectExpr("7L AS id", "'other' AS name")
    )

    assert rows(quality.constraint_violations(spark, lake.write())) == []
    violations = quality.constraint_violations(
        spark, lake.write(), catalog_dir=location
    )
    assert rows(violations) == [("view_source_fk", "2", 1)]
