"""Atomic writes for Parquet tables.

Spark stages every write in a new folder, and one small commit file then publishes all folders in
the transaction atomically::

    <location>/<table>/0000000007-<random>/part-*.parquet
    <location>/_commits/0000000007.json

A job that stops before committing leaves the tables unchanged. Nothing is overwritten or deleted,
so readers are isolated from writers and earlier versions remain readable.
"""

import copy
import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from milepost.session import new_temp_path
from milepost.sources import files


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed to the store since this job read it."""


class TableStore:
    """Versioned tables under one location, as of a given commit.

    Args:
        spark: The session used for reads and writes.
        location: The store's root folder. Defaults to a new temp path under the shared folder.
        version: The commit to read. Defaults to the latest; 0 is the empty store.
    """

    def __init__(
        self, spark: SparkSession, location: str | None, version: int | None = None
    ):
        self.spark = spark
        self.location = files.qualify_path(
            spark, str(location or new_temp_path(spark, "tables"))
        )
        self.version = self._latest_version() if version is None else version
        self._state: dict[str, dict] = {"tables": {}, "notes": {}}
        if self.version:
            self._state = json.loads(
                files.read_text(spark, self._commit_file(self.version))
            )

    @property
    def tables(self) -> list[str]:
        """The names of all tables and exports."""
        return sorted(self._state["tables"])

    def has(self, table: str) -> bool:
        """Return whether the table exists in this version."""
        return table in self._state["tables"]

    def folders(self, table: str) -> list[str]:
        """Return the table's data folders, oldest first."""
        return [
            f"{self.location}/{folder}"
            for folder in self._state["tables"][table]["folders"]
        ]

    def read(self, table: str) -> DataFrame:
        """Read all rows of the table."""
        return self._read_folders(table, self.folders(table))

    def at(self, version: int) -> "TableStore":
        """Return the store as of the given version."""
        return TableStore(self.spark, self.location, version)

    def read_written(self, table: str) -> DataFrame:
        """Read only the rows that this commit wrote to the table."""
        return self.read_since(table, self.version - 1)

    def read_since(self, table: str, version: int) -> DataFrame:
        """Read the table's rows that were written after the given version."""
        previous_store = self.at(version)
        previous_folders = (
            previous_store.folders(table) if previous_store.has(table) else []
        )
        return self._read_folders(
            table, [f for f in self.folders(table) if f not in previous_folders]
        )

    def superseded_folders(self) -> list[str]:
        """List folders from earlier commits and aborted jobs that this version does not reference.

        They are safe to delete once no reader uses an earlier version. Folders of running jobs are
        excluded, because their names are prefixed with a later version number.
        """
        return [
            f"{self.location}/{table}/{name}"
            for table, metadata in self._state["tables"].items()
            for name in sorted(files.list_names(self.spark, f"{self.location}/{table}"))
            if f"{table}/{name}" not in metadata["folders"]
            and name < f"{self.version + 1:010d}"
        ]

    def note(self, key: str, default: Any = None) -> Any:
        """Return a commit metadata value, such as a job's progress."""
        return self._state["notes"].get(key, default)

    def publish(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table in its own commit and return the stored rows."""
        with self.commit() as transaction:
            return transaction.replace(table, rows)

    @contextmanager
    def commit(self) -> Iterator["Change"]:
        """Open a transaction and commit its writes atomically if the block exits without error."""
        transaction = Change(self, copy.deepcopy(self._state))
        yield transaction
        if transaction.state == self._state:
            return
        try:
            commit_json = json.dumps(transaction.state)
            files.create_text(
                self.spark, self._commit_file(self.version + 1), commit_json
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} changed; run the job again"
            ) from error
        self.version, self._state = self.version + 1, transaction.state

    def _read_folders(self, table: str, folders: list[str]) -> DataFrame:
        return _read_parquet(self.spark, self._state["tables"][table], folders)

    def _latest_version(self) -> int:
        names = files.list_names(self.spark, f"{self.location}/_commits")
        return max(
            (int(n.removesuffix(".json")) for n in names if n.endswith(".json")),
            default=0,
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.location}/_commits/{version:010d}.json"


class Change:
    """A transaction that stages the writes for one commit.

    ``append`` and ``replace`` return the written rows, read back from the new files.

    Attributes:
        n_written: The number of rows written to each table in this transaction.
    """

    def __init__(self, store: TableStore, state: dict[str, dict]):
        self._store = store
        self.state = state
        self.n_written: Counter[str] = Counter()

    def has(self, table: str) -> bool:
        """Return whether the table is already committed or is staged in this transaction."""
        return table in self.state["tables"]

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table, keeping its partitioning unless ``partition_by`` is given."""
        existing_partition_columns = (
            self.state["tables"].pop(table, {}).get("partition_by", ())
        )
        return self.append(
            table, rows, partition_by=partition_by or existing_partition_columns
        )

    def append(
        self,
        table: str,
        rows: DataFrame,
        max_rows_per_file: int = 0,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows to a table, creating it if needed. The rows must match the table's schema.

        ``partition_by`` sets the partition columns and applies only to a new table.
        """
        new_metadata = {"schema": rows.schema.jsonValue(), "folders": []}
        if partition_by:
            new_metadata["partition_by"] = list(partition_by)
        metadata = self.state["tables"].setdefault(table, new_metadata)
        schema = StructType.fromJson(metadata["schema"])
        if schema.simpleString() != rows.schema.simpleString():
            raise ValueError(
                f"{table} holds {schema.simpleString()}, not {rows.schema.simpleString()}"
            )

        observation = Observation()
        partition_columns = metadata.get("partition_by", [])
        if partition_columns:
            rows = rows.hint("rebalance", *partition_columns)
        observed_rows = rows.observe(observation, count("*").alias("n_rows"))
        writer = observed_rows.write.option("maxRecordsPerFile", max_rows_per_file)
        writer.parquet(self._add_folder(table), partitionBy=partition_columns)
        n_rows = observation.get["n_rows"]
        written_rows = self._read(table, metadata["folders"][-1:])
        if n_rows == 0 and len(metadata["folders"]) > 1:
            metadata["folders"].pop()
        self.n_written[table] += n_rows
        return written_rows

    def fold_newest(
        self, table: str, n_folders: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the table's latest ``n_folders`` into one, applying ``transform`` to the rows."""
        folders = self.state["tables"][table]["folders"]
        rows = transform(self._read(table, folders[-n_folders:]))
        del folders[-n_folders:]
        self.append(table, rows)

    def replace_folder(self, name: str) -> str:
        """Allocate a new folder path for an export in any format, superseding the previous one."""
        self.state["tables"][name] = {"folders": []}
        return self._add_folder(name)

    def set_note(self, key: str, value: Any) -> None:
        """Set a small JSON metadata value to commit with the tables; None removes the key."""
        self.state["notes"][key] = value
        if value is None:
            del self.state["notes"][key]

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        paths = [f"{self._store.location}/{folder}" for folder in folders]
        return _read_parquet(self._store.spark, self.state["tables"][table], paths)

    def _add_folder(self, table: str) -> str:
        folder = f"{table}/{self._store.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        self.state["tables"][table]["folders"].append(folder)
        return f"{self._store.location}/{folder}"


def _read_parquet(spark: SparkSession, metadata: dict, folders: list[str]) -> DataFrame:
    schema = StructType.fromJson(metadata["schema"])
    paths = list(map(files.escape_glob, folders))
    if not (paths and metadata.get("partition_by")):
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    # Spark's partition discovery handles one root at a time and puts partition columns last.
    scans = (
        spark.read.schema(schema).parquet(path).select(*schema.names) for path in paths
    )
    return reduce(lambda acc, scan: acc.union(scan), scans)
