import pytest

from milepost.model import METADATA, READINGS_TABLE, VIEWS_TABLE
from milepost.plans import metadata
from milepost.plans.reports import catalog_lake_reconciliation
from milepost.sources.store import TableStore
from milepost.streaming.catalog import stream_change_alerts
from tests.compare import by_key, rows
from tests.failures import fail_at_commit
from tests.lakes import metadata_name, parse_timestamp, make_segment, view

NEW_TABLE = "tmc_metadata_2020_v20260101000000"


@pytest.fixture
def data_dir(lake) -> str:
    """Write a lake with stale (ny 2020), missing (nj, empty) and current (ny 2019) metadata."""
    lake.road_catalog().chain(
        [make_segment("a")], [make_segment("a"), make_segment("b")]
    )
    lake.snapshot(metadata_name(1), [make_segment("a")])
    lake.chain([], state="nj")
    lake.chain([make_segment("c")], year=2019)
    lake.snapshot(metadata_name(2, 2019))
    lake.add(
        READINGS_TABLE,
        make_segment(
            "a", state="ny", measured_at=parse_timestamp("2020-06-01"), speed=5.0
        ),
    )
    return lake.add(VIEWS_TABLE, view(1, source_id=99)).write()


def test_metadata_build_refreshes_cache(spark, data_dir, location):
    def get_statuses():
        result = metadata.stale_metadata_snapshots(spark, data_dir, location)
        return [status for *_, status in rows(result, "state", "data_year", "status")]

    assert get_statuses() == ["MISSING", "CURRENT", "STALE"]
    metadata.build_segment_metadata(spark, data_dir, location)
    assert get_statuses() == ["CURRENT"] * 3


def test_rebuild_interrupted_at_every_commit_creates_no_duplicates(
    spark, data_dir, tmp_path
):
    snapshots_dir = str(tmp_path / "snapshots")
    catalog_dir = str(tmp_path / "catalog")

    def rebuild():
        return rows(
            metadata.rebuild_stale_metadata(spark, data_dir, snapshots_dir, catalog_dir)
        )

    for _ in range(3):
        with fail_at_commit(1, after=True):
            rebuild()
    assert rebuild() == [
        (
            "nj",
            2020,
            "MISSING",
            NEW_TABLE,
            0,
            0,
            0,
            "INITIAL_VERSION",
            False,
            "CURRENT",
        ),
        ("ny", 2019, "CURRENT", None, None, None, None, None, False, "CURRENT"),
        ("ny", 2020, "STALE", NEW_TABLE, 2, 1, 0, "SCHEMA_CHANGED", True, "CURRENT"),
    ]
    assert {row[2:] for row in rebuild()} == {
        ("CURRENT", *[None] * 5, False, "CURRENT")
    }

    catalog = TableStore(spark, catalog_dir)
    assert rows(TableStore(spark, snapshots_dir).read(METADATA.name), "tmc") == [
        ("a",),
        ("b",),
    ]
    assert rows(catalog.read(VIEWS_TABLE), "source_id") == [(4,), (4,), (99,)]
    assert rows(catalog.read(metadata.VIOLATIONS)) == [("view_source_fk", "99", 1)]
    alerts = stream_change_alerts(spark, data_dir, catalog_dir)
    assert by_key(alerts, "source_id", "n_schema_changed") == {4: 1}
    report = catalog_lake_reconciliation(spark, data_dir, catalog_dir)
    assert (
        rows(report.filter(report.table_name == NEW_TABLE), "status")
        == [("CATALOGUED",)] * 2
    )
