"""Helpers to stream a lake table and commit each micro-batch to a store exactly once."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from milepost.sources import files
from milepost.sources.lake import Lake
from milepost.sources.store import Change, TableStore

DEFAULT_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
_MIN_ROWS_PER_FILE = 20_000
_MAX_FOLDERS = 16


def read_stream(lake: Lake, table: str, store: TableStore, n_batches: int) -> DataFrame:
    """Stream a table's folder, reading its existing files in about ``n_batches`` micro-batches.

    A single-file table cannot be a streaming source. It is split once, preserving row order, into
    staging files in the store, and those are streamed. If the source file changes later, this
    raises ``ValueError``, because the new rows cannot be identified.
    """
    if n_batches < 1:
        raise ValueError("n_batches must be at least 1")
    path, rows = lake.path(table), lake.read(table)
    if not files.is_folder(lake.spark, path):
        staging_table = f"landed_{table}"
        version = files.version(lake.spark, path)
        if not store.has(staging_table):
            with store.commit() as change:
                change.append(
                    staging_table,
                    rows,
                    max_rows_per_file=_compute_rows_per_file(rows, n_batches),
                )
                change.set_note(staging_table, version)
        if store.note(staging_table, version) != version:
            raise ValueError(
                f"{path} has changed; deliver new rows as new files in a folder"
            )
        (path,), rows = store.folders(staging_table), store.read(staging_table)
    files_per_batch = min(
        max(math.ceil(len(rows.inputFiles()) / n_batches), 1), MAX_FILES_PER_BATCH
    )
    reader = lake.spark.readStream.schema(rows.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        files.escape_glob(path)
    )


def _compute_rows_per_file(rows: DataFrame, n_batches: int) -> int:
    """Size files so that each batch has one per core, or fewer to avoid small files."""
    rows_per_batch = math.ceil(rows.count() / n_batches)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        rows_per_batch / min(rows_per_batch // _MIN_ROWS_PER_FILE + 1, n_cores)
    )


def run_available_batches(
    name: str,
    stream: DataFrame,
    store: TableStore,
    write_batch: Callable[[Change, DataFrame], object],
) -> None:
    """Call ``write_batch`` for each available micro-batch, with one store commit per batch.

    Spark replays a batch if it stops before checkpointing the batch as complete. The batch ID is
    committed together with the writes, so replaying a committed batch writes nothing.
    """
    progress_key = f"stream:{name}"
    checkpoint = f"{store.location}/_streams/{name}"
    if store.note(progress_key) is not None and not files.exists(
        store.spark, checkpoint
    ):
        raise FileNotFoundError(
            f"{checkpoint} is gone, so new batches would be taken for repeats"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.note(progress_key, -1):
            batch_df.count()  # Spark's state store only advances if the batch is evaluated.
            return
        with store.commit() as change:
            write_batch(change, batch_df)
            change.set_note(progress_key, batch_id)

    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(commit_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if store.note(progress_key) is None:
        with store.commit() as change:  # No input yet; create empty tables for downstream readers.
            write_batch(change, store.spark.createDataFrame([], stream.schema))


def compact_if_needed(
    store: TableStore,
    change: Change,
    table: str,
    compact_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Compact a table's newest folders if it is at the folder limit. Call before appending.

    Compaction is size-tiered: an older folder is included only if the newer ones total at least
    half its size, so each row is rewritten a logarithmic number of times.
    """
    folders = store.folders(table) if store.has(table) else []
    if len(folders) >= _MAX_FOLDERS:
        sizes = [files.size(store.spark, folder) for folder in reversed(folders)]
        n_to_compact = 2
        while n_to_compact < len(sizes) and sizes[n_to_compact] <= 2 * sum(
            sizes[:n_to_compact]
        ):
            n_to_compact += 1
        change.fold_newest(table, n_to_compact, compact_fn)


class KeyedTable:
    """A merge-on-read table that supports upserts and exposes one current row per key.

    A merge appends only the batch's rows, and a read selects the latest row per key. Merges
    periodically compact the whole table to keep reads cheap.
    """

    def __init__(self, store: TableStore, name: str, key: Sequence[str]):
        self._store = store
        self._name = name
        self._key = list(key)

    @property
    def exists(self) -> bool:
        """Whether a merge has been committed."""
        return self._store.has(self._name)

    def merge(self, change: Change, rows: DataFrame) -> None:
        """Upsert ``rows``, which must have unique keys."""
        rows = rows.withColumn("_commit", lit(self._store.version + 1))
        if self.exists and len(self._store.folders(self._name)) >= _MAX_FOLDERS:
            change.replace(
                self._name, self._newest(self._store.read(self._name).union(rows))
            )
        else:
            change.append(self._name, rows)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._store.read(self._name)).drop("_commit")

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = struct(*rows.drop(*self._key).columns)
        latest = rows.groupBy(*self._key).agg(max_by(values, "_commit").alias("newest"))
        return latest.select(*self._key, "newest.*").select(*rows.columns)
