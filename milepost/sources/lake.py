"""Read the input tables of a data lake."""

import re
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower
from pyspark.sql.types import StructType

from milepost.functions.values import quote_identifier
from milepost.model import (
    COLUMNS_TABLE,
    GEOJSON_SCHEMAS_TABLE,
    IDENTIFICATION,
    LISTING_TABLE,
    METADATA,
    ROAD_FAMILIES,
    SHAPES,
    SOURCES_TABLE,
    TABLE_SCHEMAS,
    VIEWS_TABLE,
    DatasetFamily,
)
from milepost.operators.chains import discover_snapshots, link_versions
from milepost.operators.describe import build_geojson_registry
from milepost.operators.execution import repartition_small_scan
from milepost.operators.inventory import live_columns
from milepost.operators.stack import SnapshotStack, stack_snapshots
from milepost.sources import files
from milepost.sources.store import TableStore

# Up to this on-disk listing size, any single version chain fits comfortably in one task.
_SMALL_LISTING_BYTES = 32 * 1024 * 1024
# Tables that snapshot builds append to.
BUILT_TABLES = (LISTING_TABLE, COLUMNS_TABLE, METADATA.name)
_FAMILIES = {family.name: family for family in ROAD_FAMILIES}
_RESERVED_COLUMNS = {
    "state",
    "data_year",
    "family",
    "stamp",
    "snapshot_id",
    "n_rows",
    "change",
}


class Lake:
    """A data lake with one ``<table>.parquet`` file or folder per table in the data model.

    Snapshots that jobs have built in ``snapshots_dir`` are read as part of the lake.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, snapshots_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._built = TableStore(spark, snapshots_dir) if snapshots_dir else None

    def path(self, table: str) -> str:
        """Return the path of a table's Parquet data."""
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema. Snapshot stacks also keep any extra file columns.

        Catalog tables are optional: sources and views default to empty tables, and GeoJSON schemas
        default to the standard registry.
        """
        schema = TABLE_SCHEMAS[table]
        path = self.path(table)
        if table in (SOURCES_TABLE, VIEWS_TABLE, GEOJSON_SCHEMAS_TABLE) and self._lacks(
            path
        ):
            if table == GEOJSON_SCHEMAS_TABLE:
                return build_geojson_registry(self.spark)
            return self.spark.createDataFrame([], schema)
        if table in _FAMILIES:
            rows = self._read_stack(_FAMILIES[table], StructType.fromDDL(schema))
        else:
            rows = self.spark.read.schema(schema).parquet(files.escape_glob(path))
        if table in BUILT_TABLES and self._built and self._built.has(table):
            return rows.unionByName(self._built.read(table), allowMissingColumns=True)
        return rows

    def live_columns(self) -> DataFrame:
        """Return the column inventory, excluding dropped and system columns."""
        return live_columns(self.read(COLUMNS_TABLE))

    def shapes(self) -> DataFrame:
        """Read the map layers, repartitioned across all cores because parsing is expensive."""
        return repartition_small_scan(self.read(SHAPES))

    def snapshots(
        self,
        families: Sequence[DatasetFamily] | None = None,
        listing: DataFrame | None = None,
    ) -> DataFrame:
        """Return linked snapshot versions, optionally limited to ``families`` or a ``listing``."""
        listing = self.read(LISTING_TABLE) if listing is None else listing
        is_large = (
            files.size(self.spark, self.path(LISTING_TABLE)) > _SMALL_LISTING_BYTES
        )
        return link_versions(
            discover_snapshots(listing, families), long_chains=is_large
        )

    def stacks(
        self,
        families: Sequence[DatasetFamily] = ROAD_FAMILIES,
        with_columns: bool = False,
        listing: DataFrame | None = None,
    ) -> list[SnapshotStack]:
        """Return one snapshot stack per family; ``with_columns`` adds snapshot column names."""
        rows_by_family = {family: self.read(family.name) for family in families}
        columns = self.live_columns() if with_columns else None
        return stack_snapshots(
            self.snapshots(families, listing), rows_by_family, columns
        )

    def downloads(self, with_columns: bool = False) -> SnapshotStack:
        """Return the stack of downloaded segment tables, the input to most jobs."""
        return self.stacks([IDENTIFICATION], with_columns)[0]

    def _read_stack(
        self, family: DatasetFamily, declared_schema: StructType
    ) -> DataFrame:
        """Read a family's rows with schema merging, so change detection covers added columns."""
        path = files.escape_glob(self.path(family.name))
        try:
            merged_schema = self.spark.read.parquet(path, mergeSchema=True).schema
        except (PySparkException, Py4JJavaError):
            # Schema merging fails if there are no files yet, a file is corrupt, or a column type
            # was widened. Fall back to the declared schema so that only jobs that need such a
            # file fail, unless the fallback would silently drop a column.
            if self._declares_other_columns(family, declared_schema.names):
                raise
            merged_schema = declared_schema
        extra_fields = [
            field
            for field in merged_schema
            if field.name.lower() not in declared_schema.names
        ]
        extra_fields.sort(key=lambda field: field.name)
        rows = self.spark.read.schema(
            StructType([*declared_schema, *extra_fields])
        ).parquet(path)
        extra_columns = [
            col(quote_identifier(field.name)).alias(_safe_column_name(field.name))
            for field in extra_fields
        ]
        return rows.select(*declared_schema.names, *extra_columns)

    def _declares_other_columns(self, family: DatasetFamily, known: list[str]) -> bool:
        if not files.exists(self.spark, self.path(COLUMNS_TABLE)):
            return False
        columns = (
            Lake(self.spark, self.data_dir).live_columns().filter(named_like([family]))
        )
        return not columns.filter(~lower("column_name").isin(known)).isEmpty()

    def _lacks(self, path: str) -> bool:
        """Return whether a table is missing from an existing lake; a bad root must still fail."""
        return not files.exists(self.spark, path) and files.exists(
            self.spark, self.data_dir
        )


def _safe_column_name(name: str) -> str:
    """Sanitize a name so it needs no quoting and avoids reserved snapshot metadata columns."""
    if (
        re.fullmatch("[A-Za-z][A-Za-z0-9_]*", name)
        and name.lower() not in _RESERVED_COLUMNS
    ):
        return name
    return "file_" + re.sub("[^A-Za-z0-9]", lambda match: f"_{ord(match[0]):x}_", name)
