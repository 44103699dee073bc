import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from milepost import sql_forms
from milepost.jobs import JOBS
from milepost.model import (
    DESCRIPTORS_TABLE,
    READINGS_TABLE,
    SHAPES,
    SOURCES_TABLE,
    VIEWS_TABLE,
)
from milepost.sources.catalog import REJECTED_DESCRIPTORS
from milepost.sources.lake import Lake
from milepost.sources.store import TableStore
from milepost.streaming import roads, runner
from milepost.streaming.catalog import (
    DESCRIPTIONS,
    stream_register_sources,
    stream_table_columns,
)
from milepost.streaming.labels import stream_snapshot_labels
from tests.compare import assert_matches_sql, by_key, rows
from tests.failures import fail_at_commit
from tests.lakes import parse_date, download_name, parse_timestamp, make_segment, view

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_is_exactly_once_with_failures_before_and_after_commit(
    spark, odd_lake, location, name
):
    with fail_at_commit(1, after=True):
        JOBS[name](spark, odd_lake, location)
    with fail_at_commit(1):
        JOBS[name](spark, odd_lake, location)

    result = JOBS[name](spark, odd_lake, location)
    assert_matches_sql(result, odd_lake, sql_forms.load(name))
    assert TableStore(spark, location).version == runner.DEFAULT_BATCHES


def test_late_snapshot_relabels_successor_and_original_replaces_copy(
    spark, lake, location
):
    first = download_name(1)
    late = download_name(2)
    last = download_name(3)

    def run_label_stream():
        result = stream_snapshot_labels(spark, lake.write(), location)
        return by_key(result, "table_name", "prev_table_name", "label")

    lake.snapshot(first + "_bak", [make_segment("a")])
    lake.snapshot(last, [make_segment("a")])
    assert run_label_stream() == {
        first + "_bak": (None, "INITIAL_VERSION"),
        last: (first + "_bak", "UNCHANGED"),
    }

    lake.snapshot(first, [])
    lake.snapshot(late, [make_segment("a"), make_segment("b")])
    assert run_label_stream() == {
        first: (None, "INITIAL_VERSION"),
        late: (first, "UNCHANGED"),
        last: (late, "DATA_CHANGED"),
    }


def test_registered_source_keeps_its_id_and_metadata(spark, lake, location):
    def ingest_descriptors(*requests):
        lake.add(
            DESCRIPTORS_TABLE,
            *(
                {"descriptor_id": n, "name": name, "description": str(n)}
                for n, name in requests
            ),
        )
        result = stream_register_sources(spark, lake.write(), location)
        return by_key(
            result, "name", "id", "descriptor_id", "description", "n_requests"
        )

    lake.add(SOURCES_TABLE, {"id": 5, "name": "known"})
    assert ingest_descriptors((8, "b"), (7, "b"), (6, None)) == {
        "known": (5, None, None, 0),
        "b": (6, 7, "7", 2),
    }
    assert ingest_descriptors(
        (1, "b"), (7, "b"), (2, "a"), (3, "known"), (6, None)
    ) == {
        "known": (5, None, None, 1),
        "b": (6, 7, "7", 3),
        "a": (7, 2, "2", 1),
    }
    assert rows(
        TableStore(spark, location).read(REJECTED_DESCRIPTORS), "descriptor_id"
    ) == [(6,)]


def test_every_shape_is_accepted_or_quarantined_unchanged(spark, odd_lake, location):
    roads.stream_geojson_quarantine(spark, odd_lake, location)
    store = TableStore(spark, location)
    accepted = store.read(roads.ACCEPTED_SHAPES)
    quarantined = store.read(roads.QUARANTINED_SHAPES)
    actual = rows(accepted.union(quarantined.drop("reason")))
    assert actual == rows(Lake(spark, odd_lake).read(SHAPES))
    assert quarantined.filter("reason IS NULL").isEmpty()


def test_revision_arriving_years_late_updates_daily_statistics(spark, lake, location):
    def ingest_reading(measured_at, received_at, speed):
        timestamps = {
            "measured_at": parse_timestamp(measured_at),
            "received_at": parse_timestamp(received_at),
        }
        lake.add(
            READINGS_TABLE, {"state": "ny", "tmc": "a", "speed": speed} | timestamps
        )
        daily_stats = roads.stream_travel_time_statistics(spark, lake.write(), location)
        return [row[2:] for row in rows(daily_stats)]

    assert ingest_reading("2015-01-01", "2015-01-03", 50.0) == [(1, 1, 1, 1, 50.0)]
    ingest_reading("2020-01-01", "2020-01-01", 10.0)
    assert ingest_reading("2015-01-01", "2020-01-02", 30.0)[0] == (2, 1, 1, 1, 30.0)
    assert ingest_reading("2015-01-01", "2015-01-02", 99.0) == [
        (3, 1, 1, 0, 30.0),
        (1, 1, 1, 0, 10.0),
    ]


def test_single_file_is_streamed_exactly_once_in_multiple_batches(
    spark, samples, location
):
    for _ in range(2):
        stream_table_columns(spark, str(samples / "sf0.001"), location, n_batches=4)
        assert len(TableStore(spark, location).folders(DESCRIPTIONS)) == 4


def test_stream_cannot_resume_without_checkpoint(spark, lake, location, tmp_path):
    stream_table_columns(spark, lake.write(), location)
    shutil.copytree(
        location, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(FileNotFoundError, match="taken for repeats"):
        stream_table_columns(spark, lake.write(), str(tmp_path / "copy"))


def test_keyed_table_compacts_upserts(spark, location, monkeypatch):
    monkeypatch.setattr(runner, "_MAX_FOLDERS", 3)
    store = TableStore(spark, location)
    table = runner.KeyedTable(store, "t", ["id"])
    for step in range(5):
        with store.commit() as txn:
            table.merge(
                txn, spark.range(step, step + 2).selectExpr(f"{step} AS step", "id")
            )

    assert by_key(table.read(), "id", "step") == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4}
    assert len(store.folders("t")) == 2


def test_stream_rejects_modified_single_file_source(spark, samples, location, tmp_path):
    columns = pq.read_table(samples / "sf0.001" / "table_columns.parquet")
    pq.write_table(columns[:20], tmp_path / "table_columns.parquet")
    stream_table_columns(spark, str(tmp_path), location, n_batches=1)
    pq.write_table(columns[:60], tmp_path / "table_columns.parquet")
    with pytest.raises(ValueError, match="has changed"):
        stream_table_columns(spark, str(tmp_path), location)


def test_stream_prunes_month_partitions_and_compacts_folders(
    spark, lake, location, monkeypatch
):
    def ingest_readings(*dates):
        lake.add(
            READINGS_TABLE,
            *(
                {"state": "ny", "tmc": "a", "measured_at": parse_timestamp(d)}
                for d in dates
            ),
        )
        result = roads.stream_travel_time_statistics(spark, lake.write(), location)
        return [n_rows for _, n_rows in rows(result, "measured_date", "n_rows")]

    with monkeypatch.context() as patch:
        patch.setattr(runner, "_MAX_FOLDERS", 2)
        for measured_date in ("2015-01-01", "2018-06-01", "2020-01-01"):
            ingest_readings(measured_date)
    assert len(TableStore(spark, location).folders(roads.RECEIVED_READINGS)) == 2

    pruned_files = list(
        Path(location).glob("received_readings/*/month=201806/*.parquet")
    )
    for path in pruned_files:
        path.write_text("damaged on purpose, so that reading it would fail")
    assert pruned_files and ingest_readings("2015-01-01", "2020-01-01") == [2, 1, 2]


def test_revisions_apply_to_readings_stored_without_month_column(spark, lake, location):
    reading = {"state": "ny", "tmc": "a", "measured_at": parse_timestamp("2015-01-01")}
    lake.add(READINGS_TABLE, reading)
    roads.stream_travel_time_statistics(spark, lake.write(), location)
    store = TableStore(spark, location)
    stored = store.read(roads.RECEIVED_READINGS)
    assert rows(stored, "month") == [(201501,)]
    with store.commit() as txn:
        del txn.state["tables"][roads.RECEIVED_READINGS]
        txn.append(roads.RECEIVED_READINGS, stored.drop("month"))

    lake.add(READINGS_TABLE, reading)
    result = roads.stream_travel_time_statistics(spark, lake.write(), location)
    assert rows(result, "n_rows", "n_readings") == [(2, 1)]


def test_alerts_deduplicate_changes_and_include_newly_loaded_views(
    spark, lake, location
):
    def make_labelled_view(view_id, table, label):
        statistics = f'{{"previous_version_comparison":"{label}"}}'
        return view(
            view_id,
            8,
            table,
            last_updated=parse_timestamp("2020-05-01 10"),
            statistics=statistics,
        )

    lake.road_catalog().chain([make_segment("a")], [make_segment("b")])
    lake.add(
        VIEWS_TABLE,
        make_labelled_view(1, "b", "DATA_CHANGED"),
        make_labelled_view(2, "b", "DATA_CHANGED"),
    )
    lake.add(
        VIEWS_TABLE,
        make_labelled_view(3, "a", "SCHEMA_CHANGED"),
        make_labelled_view(4, "c", "UNCHANGED"),
    )
    initial_alert = (8, parse_date("2020-05-01"), None, 1, 1, ["a", "b"])
    assert rows(JOBS["stream_change_alerts"](spark, lake.write(), location)) == [
        initial_alert
    ]

    load_alert = (
        2,
        parse_date("2021-01-02"),
        "ROADS:TMC_IDENTIFICATION",
        0,
        1,
        [f'"ny".{download_name(2)}'],
    )
    for _ in range(2):
        JOBS["load_identification_views"](spark, lake.write(), location)
        assert rows(JOBS["stream_change_alerts"](spark, lake.write(), location)) == [
            load_alert,
            initial_alert,
        ]


def test_keeps_latest_download_and_breaks_ties_by_min_table_name_and_content(
    spark, lake
):
    early = parse_timestamp("2021-01-01")
    late = parse_timestamp("2021-02-01")
    lake.snapshot(
        download_name(3), [make_segment("a", road="A", download_timestamp=late)]
    )
    lake.write()
    lake.snapshot(
        download_name(2),
        [make_segment("a", road=r, download_timestamp=late) for r in "CB"],
    )
    lake.snapshot(
        download_name(1),
        [make_segment("a", download_timestamp=early), make_segment("undated")],
    )
    assert rows(roads.stream_latest_segments(spark, lake.write())) == [
        ("ny", "a", early, late, download_name(2), "B", None, None, None)
    ]
