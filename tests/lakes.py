"""Helpers for building small test lakes row by row."""

import datetime
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost import model

DEFAULT_COLUMNS = ("tmc", "road", "miles", "aadt")


def download_name(day: int, year: int = 2020) -> str:
    """Return the table name of a download for ``year``, versioned ``day`` January 2021."""
    return f"tmc_identification_{year}_v202101{day:02d}t000000"


def metadata_name(day: int, year: int = 2020) -> str:
    """Return the name of a cached metadata table for ``year``, versioned ``day`` January 2021."""
    return f"tmc_metadata_{year}_v202101{day:02d}000000"


def parse_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def parse_date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def make_segment(tmc: str | None, **values) -> dict:
    return {"tmc": tmc, **values}


def view(number: int, source_id: int, data_table: str | None = None, **fields) -> dict:
    return {"id": number, "source_id": source_id, "data_table": data_table, **fields}


class SmallLake:
    """Test lake builder that buffers rows and flushes them as one new Parquet file per table."""

    def __init__(self, root: Path):
        self.root = root
        self._pending = defaultdict(list)
        self._n_writes = 0

    def add(self, table: str, *rows: dict) -> "SmallLake":
        """Add rows to a table; missing columns default to null."""
        self._pending[table].extend(rows)
        return self

    def table(self, schema: str, name: str, columns=(), listed: bool = True) -> str:
        """Declare a table. Columns are names or (name, type) pairs; a type may end in NOT NULL."""
        table_key = {"table_schema": schema, "table_name": name}
        if listed:
            self.add(model.LISTING_TABLE, table_key)
        for ordinal, column in enumerate(columns, start=1):
            column_name, declared_type = (
                (column, "text") if isinstance(column, str) else column
            )
            definition = {
                "column_name": column_name,
                "column_type": declared_type.removesuffix(" NOT NULL"),
                "column_not_null": declared_type.endswith(" NOT NULL"),
                "column_number": ordinal,
                "is_dropped": False,
            }
            self.add(model.COLUMNS_TABLE, table_key | definition)
        return name

    def snapshot(
        self, name: str, rows=(), columns=DEFAULT_COLUMNS, state: str = "ny"
    ) -> str:
        """Add a snapshot table and its rows to the road family that matches its name."""
        (family,) = (f.name for f in model.ROAD_FAMILIES if name.startswith(f.name))
        self.add(
            family,
            *({"table_schema": state, "table_name": name, **row} for row in rows),
        )
        return self.table(state, name, columns)

    def chain(
        self, *versions, state: str = "ny", year: int = 2020, **options
    ) -> list[str]:
        """Add one download per list of rows, on consecutive days."""
        return [
            self.snapshot(download_name(day, year), rows, state=state, **options)
            for day, rows in enumerate(versions, start=1)
        ]

    def road_catalog(self) -> "SmallLake":
        """Register the four road datasets with IDs 1 to 4, and add state codes for ny and nj."""
        source_names = [
            model.READINGS_SOURCE,
            model.IDENTIFICATION.source_name,
            model.SHAPES_SOURCE,
            model.METADATA.source_name,
        ]
        self.add(
            model.SOURCES_TABLE,
            *({"id": n, "name": name} for n, name in enumerate(source_names, start=1)),
        )
        state_codes = [("ny", "36"), ("ny", "36"), ("nj", "34")]
        return self.add(
            model.GEOGRAPHY_TABLE,
            *({"state": s, "state_code": code} for s, code in state_codes),
        )

    def write(self) -> str:
        """Flush the buffered rows and return the lake's root directory."""
        for table, ddl in model.TABLE_SCHEMAS.items():
            table_dir = self.root / f"{table}.parquet"
            rows = self._pending.pop(table, [])
            if rows or not table_dir.exists():
                table_dir.mkdir(parents=True, exist_ok=True)
                schema = to_arrow_schema(StructType.fromDDL(ddl))
                assert all(set(row) <= set(schema.names) for row in rows)
                part_file = table_dir / f"part-{self._n_writes:03d}.parquet"
                pq.write_table(pa.Table.from_pylist(rows, schema), part_file)
        self._n_writes += 1
        return str(self.root)
