"""Tests for cataloguing tables and deriving their metadata using only their data files."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from milepost.model import VIEWS_TABLE
from milepost.plans.loads import REFUSED_LOADS
from milepost.plans.refresh import load_folders
from milepost.sources.store import TableStore
from tests.compare import rows
from tests.failures import fail_at_commit
from tests.lakes import download_name, metadata_name, view


def write(folder, schema=None, **columns):
    folder.mkdir(parents=True)
    pq.write_table(pa.table(columns, schema), folder / "part.parquet")


def test_folders_are_loaded_and_backfilled_exactly_once_after_failure(
    spark, lake, location, tmp_path
):
    root = tmp_path / "folders"
    for day, limit in enumerate([55, 65, 65], start=1):
        write(root / "ny" / download_name(day), state=[limit], download_timestamp=[day])
    write(root / "ny" / f"{download_name(3)}_bak", state=[0])
    write(root / "zz" / metadata_name(1), tmc=["a state without a code"])
    lake_dir = lake.road_catalog().add(VIEWS_TABLE, view(7, 1)).write()

    with fail_at_commit(2):
        load_folders(spark, str(root), lake_dir, location, schema_name="ny")
    views = load_folders(spark, str(root), lake_dir, location, schema_name="ny")

    actual = [
        (view_id, *json.loads(text).values())
        for view_id, text in rows(views, "id", "statistics")
    ]
    assert actual == [(8, "INITIAL_VERSION"), (9, "DATA_CHANGED"), (10, "UNCHANGED")]
    column_metadata = json.loads(views.first().source_metadata)
    assert [column["name"] for column in column_metadata] == [
        "state",
        "download_timestamp",
    ]
    store = TableStore(spark, location)
    assert store.read(VIEWS_TABLE).count() == 4
    assert rows(store.read(REFUSED_LOADS), "state", "problem") == [
        ("zz", "NO_STATE_CODE")
    ]
    with pytest.raises(ValueError, match="bridges"):
        load_folders(spark, str(root), lake_dir, families=["bridges"])
