"""Tests for jobs that read schemas from files: the column inventory and snapshot folder jobs."""

import decimal
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq

from milepost.model import (
    DATA_CHANGED,
    INITIAL_VERSION,
    SCHEMA_CHANGED,
    TABLE_SCHEMAS,
    UNCHANGED,
)
from milepost.plans.publishing import export_snapshot_folders
from milepost.plans.versions import classify_folders
from milepost.sources.files import ArrowFileSystems
from tests.compare import rows
from tests.lakes import download_name


def write_file(folder: Path, table: pa.Table, file_name: str = "part.parquet"):
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / file_name)


def collect_labels(spark, root: Path, *tables: pa.Table) -> list[str]:
    for version, table in enumerate(tables, start=1):
        write_file(root / "ny" / download_name(version), table)
    return [
        label
        for _, label in rows(classify_folders(spark, str(root)), "table_name", "label")
    ]


def test_tasks_connect_once_per_remote_store():
    with mock.patch("pyarrow.fs.FileSystem") as mock_file_system:
        mock_file_system.from_uri.return_value = ("connection", "bucket")
        file_systems = ArrowFileSystems()
        resolved = [
            file_systems.resolve(f"s3a://bucket/a b/{name}") for name in ("x", "y%2F")
        ]
    assert resolved == [
        ("connection", "bucket/a b/x"),
        ("connection", "bucket/a b/y%2F"),
    ]
    mock_file_system.from_uri.assert_called_once_with("s3://bucket/")


def test_ignores_folders_of_other_dataset_families(spark, tmp_path):
    write_file(
        tmp_path / "ny" / "bridges_2020_v20210101000000", pa.table({"n": ["text"]})
    )
    write_file(tmp_path / "public" / "notes", pa.table({"n": [[1.5]]}))
    assert collect_labels(spark, tmp_path, *[pa.table({"n": [1]})] * 2) == [
        INITIAL_VERSION,
        UNCHANGED,
    ]


def test_numbers_compare_by_value_across_types(spark, tmp_path):
    def make_table(value, data_type):
        return pa.table({"n": pa.array([value], data_type)})

    labels = collect_labels(
        spark,
        tmp_path,
        make_table(20_000_000, pa.int32()),
        make_table(20_000_000.0, pa.float64()),
        make_table(decimal.Decimal("20000000.00"), pa.decimal128(12, 2)),
        make_table("20000000", pa.string()),
        make_table(2**53, pa.int64()),
        make_table(2**53 + 1, pa.int64()),
    )
    assert labels == [
        INITIAL_VERSION,
        UNCHANGED,
        UNCHANGED,
        UNCHANGED,
        DATA_CHANGED,
        DATA_CHANGED,
    ]


def test_supports_map_columns_and_special_characters_in_names(spark, tmp_path):
    def make_table(entries, name="a.b c"):
        return pa.table({name: pa.array([entries], pa.map_(pa.string(), pa.int32()))})

    labels = collect_labels(
        spark,
        tmp_path / "100% odd [root]",
        make_table([("x", 1), ("y", 2)]),
        make_table([("y", 2), ("x", 1)]),
        make_table([("y", 2)]),
        make_table([("y", 2)], name="renamed"),
    )
    assert labels == [INITIAL_VERSION, UNCHANGED, DATA_CHANGED, SCHEMA_CHANGED]


def test_supports_column_names_that_collide_with_internal_columns(spark, tmp_path):
    def make_table(state):
        return pa.table({"state": [state], "table_name": ["t"], "snapshot_id": [1]})

    assert collect_labels(
        spark, tmp_path, make_table("NY"), make_table("NY"), make_table("NJ")
    )[1:] == [UNCHANGED, DATA_CHANGED]
