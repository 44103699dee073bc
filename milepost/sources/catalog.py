"""Persistent catalog of sources, their views and the GeoJSON schemas."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct
from pyspark.sql.types import StructType

from milepost.model import SOURCES_TABLE, TABLE_SCHEMAS, VIEWS_TABLE
from milepost.operators.execution import materialize_with_metrics
from milepost.operators.ordering import add_row_numbers
from milepost.operators.registration import find_unnamed_descriptors, build_new_sources
from milepost.operators.view_records import resolve_source_ids
from milepost.sources.lake import BUILT_TABLES, Lake
from milepost.sources.store import Change, TableStore

REJECTED_DESCRIPTORS = "rejected_descriptors"
SNAPSHOTS_LOCATION = "snapshots_location"

log = logging.getLogger(__name__)


class Catalog:
    """Provide access to the catalog tables in a store and the lake they describe.

    A table that is not yet stored falls back to the lake table of the same name, and is copied
    on first write. This lets any job run against a new location.

    The lake includes the built snapshots at ``snapshots_dir``, which defaults to the most
    recently catalogued snapshot location, falling back to the catalog directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        catalog_dir: str | None = None,
        snapshots_dir: str | None = None,
    ):
        self.store = TableStore(spark, catalog_dir)
        snapshots_dir = snapshots_dir or self.store.note(
            SNAPSHOTS_LOCATION, catalog_dir
        )
        self.lake = Lake(spark, data_dir, snapshots_dir)

    @classmethod
    def existing(
        cls, spark: SparkSession, data_dir: str, catalog_dir: str | None
    ) -> "Catalog":
        """Open a catalog for reading. A wrong path raises instead of falling back to the lake."""
        catalog = cls(spark, data_dir, catalog_dir)
        if catalog_dir and not catalog.store.version:
            raise FileNotFoundError(f"There is no catalog at {catalog_dir}")
        return catalog

    def read(self, table: str) -> DataFrame:
        """Read a catalog table as of the latest commit."""
        is_stored = self.store.has(table) and table not in BUILT_TABLES
        return self.store.read(table) if is_stored else self.lake.read(table)

    @property
    def sources(self) -> DataFrame:
        """The sources table, with one row per dataset."""
        return self.read(SOURCES_TABLE)

    @property
    def views(self) -> DataFrame:
        """The views table, with one row per catalogued dataset version."""
        return self.read(VIEWS_TABLE)

    def source_id(self, name: str) -> int | None:
        """Look up a source id by exact name, returning None if there is no match."""
        return resolve_source_ids(self.sources, [name]).get(name)

    def not_yet_stored(self, table: str, join_key: str) -> DataFrame:
        """Return the lake table's rows whose keys the catalog has neither stored nor deleted."""
        new_df = self.lake.read(table)
        for stored_table in filter(self.store.has, [table, _deleted_table_name(table)]):
            new_df = new_df.join(self.store.read(stored_table), join_key, "left_anti")
        return new_df

    def last_id(self, table: str) -> int:
        """Return the table's maximum id, including deleted rows, or 0 if there is none."""
        ids_df = self.read(table).select("id")
        if self.store.has(_deleted_table_name(table)):
            ids_df = ids_df.union(self.store.read(_deleted_table_name(table)))
        return max(ids_df.agg(F.max("id")).first()[0] or 0, 0)

    def with_new_ids(
        self, table: str, records_df: DataFrame, order: Sequence[str]
    ) -> DataFrame:
        """Assign the table's next sequential ids to the records, in the given order."""
        return add_row_numbers(records_df, order, "id", first=self.last_id(table) + 1)

    def insert(
        self, change: Change, table: str, records_df: DataFrame, order: Sequence[str]
    ) -> DataFrame:
        """Append records and return them with their new ids. Missing columns are stored as null."""
        with_ids_df = self.with_new_ids(table, records_df, order)
        rows = self.conform(table, with_ids_df)
        change.append(
            table, rows if change.has(table) else self.read(table).union(rows)
        )
        return with_ids_df

    def replace(self, change: Change, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows``, dropping any columns outside its schema."""
        return change.replace(table, self.conform(table, rows))

    def keep_only(self, change: Change, table: str, rows: DataFrame) -> None:
        """Retain only ``rows`` in a table, and record the deleted ids in ``deleted_<table>``."""
        retained_df = self.replace(change, table, rows)
        change.append(
            _deleted_table_name(table),
            self.read(table).select("id").join(retained_df, "id", "left_anti"),
        )

    def updated(self, table: str, values_df: DataFrame) -> DataFrame:
        """Return the table with ``values_df`` applied by id. Nulls overwrite existing values."""
        columns = values_df.drop("id").columns
        updates_df = values_df.select("id", struct(*columns).alias("update"))
        update_exprs = {
            name: expr(f"IF(update IS NULL, {name}, update.{name})") for name in columns
        }
        return (
            self.read(table)
            .join(updates_df, "id", "left")
            .withColumns(update_exprs)
            .drop("update")
        )

    def upsert_views(self, change: Change, records_df: DataFrame) -> DataFrame:
        """Upsert one view per record, matching on ``source_id`` and ``data_table``.

        Existing views retain their id and any columns missing from the records. Returns the
        records with their ids.
        """
        join_keys = ["source_id", "data_table"]
        columns = [
            name
            for name in self.views.drop(*join_keys).columns
            if name in records_df.columns
        ]
        existing_ids_df = self.views.groupBy(*join_keys).agg(F.min("id").alias("id"))
        joined_df, metrics = materialize_with_metrics(
            records_df.join(existing_ids_df, join_keys, "left"), n_known=count("id")
        )
        new_df = joined_df.filter("id IS NULL").drop("id")
        if not metrics["n_known"]:
            return self.insert(change, VIEWS_TABLE, new_df, join_keys)
        inserts_df = self.with_new_ids(VIEWS_TABLE, new_df, join_keys)
        updates_df = (
            self.views.select("id", *join_keys)
            .join(joined_df.select(*join_keys, *columns), join_keys)
            .drop(*join_keys)
        )
        change.replace(
            VIEWS_TABLE,
            self.updated(VIEWS_TABLE, updates_df).union(
                self.conform(VIEWS_TABLE, inserts_df)
            ),
        )
        return inserts_df.unionByName(joined_df.filter("id IS NOT NULL"))

    def register(self, change: Change, descriptors_df: DataFrame) -> DataFrame:
        """Insert a source for each unregistered name, and return the new sources."""
        new_sources_df = build_new_sources(self.sources, descriptors_df)
        return self.insert(change, SOURCES_TABLE, new_sources_df, ["descriptor_id"])

    def reject_nameless(self, change: Change, descriptors_df: DataFrame) -> int:
        """Quarantine unnamed descriptors in ``rejected_descriptors``; return the number added."""
        unnamed_df = find_unnamed_descriptors(descriptors_df)
        if self.store.has(REJECTED_DESCRIPTORS):
            already_rejected_df = self.store.read(REJECTED_DESCRIPTORS)
            unnamed_df = unnamed_df.join(
                already_rejected_df, "descriptor_id", "left_anti"
            )
        change.append(REJECTED_DESCRIPTORS, unnamed_df)
        n_rejected = change.n_written[REJECTED_DESCRIPTORS]
        if n_rejected:
            log.warning(
                "%d descriptors have no name; see %s", n_rejected, REJECTED_DESCRIPTORS
            )
        return n_rejected

    def conform(self, table: str, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the table's schema, filling missing columns with null."""
        return rows.to(StructType.fromDDL(TABLE_SCHEMAS[table]))


def _deleted_table_name(table: str) -> str:
    return f"deleted_{table}"
