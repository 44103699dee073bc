"""File exports partitioned by key columns: lossless CSV, JSON Lines and GeoJSON."""

import itertools
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat_ws, split
from pyspark.sql.types import StructType

from milepost.operators.execution import materialize
from milepost.sources import files

# Files with multiline values are not splittable across tasks, so cap their size.
MAX_ROWS_PER_FILE = 2_000_000

_DOCUMENT_SIZES = "path string, n_features bigint, n_bytes bigint"
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
    """Write CSV with RFC 4180 quoting. Null is an empty field, and an empty string is ``""``."""
    _partitioned_writer(df, partition_by).options(**_CSV_DIALECT).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output, failing on a malformed record or an unexpected header."""
    # Spark reads any field that equals the null marker as null, even a quoted one. Use a sentinel
    # that cannot match any value, so that only unquoted empty fields become null.
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    }
    reader = spark.read.schema(schema).options(
        **_CSV_DIALECT, **strict_options, multiLine=True
    )
    return reader.csv(files.escape_glob(folder))


def write_lines(df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
    """Write the single non-partition string column as text, one value per line."""
    _partitioned_writer(df, partition_by).text(folder)


def read_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read ``write_lines`` output."""
    if not any("=" in name for name in files.list_names(spark, folder)):
        return spark.createDataFrame(
            [], schema
        )  # No directories to infer partition columns from.
    return spark.read.schema(schema).text(files.escape_glob(folder))


def write_feature_collections(
    features_df: DataFrame, folder: str, partition_by: Sequence[str]
) -> DataFrame:
    """Write each group's ``feature`` strings as a FeatureCollection at a path built from its keys.

    Key values must not need escaping, and ``folder`` must be qualified with ``qualify_path``. Tasks
    stream directly to the destination. Returns the keys with ``n_features`` and ``n_bytes``.
    """
    with_paths_df = features_df.select(
        concat_ws("/", *partition_by).alias("path"), "feature"
    )
    file_stats_df = materialize(
        with_paths_df.repartition("path")
        .sortWithinPartitions("path", "feature")
        .mapInArrow(partial(_write_documents, folder=folder), _DOCUMENT_SIZES)
    )
    key_columns = (
        split("path", "/")[index].cast(features_df.schema[name].dataType).alias(name)
        for index, name in enumerate(partition_by)
    )
    return file_stats_df.select(*key_columns, "n_features", "n_bytes")


def _write_documents(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write each GeoJSON document atomically. Task retries are idempotent."""
    file_system, base_path = files.ArrowFileSystems().resolve(folder)

    def write_document(path: str, features: Iterable[tuple[str, str]]) -> dict:
        parent_dir = f"{base_path}/{path}".rpartition("/")[0]
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
        file_system.create_dir(parent_dir)
        with file_system.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
            stream.write(b'{"type":"FeatureCollection","features":[')
            for n_features, (_, feature) in enumerate(features, start=1):
                stream.write(f"{',' * (n_features > 1)}\n{feature}".encode())
            stream.write(b"]}\n")
            n_bytes = stream.tell()
        file_system.move(temp_path, f"{base_path}/{path}.geojson")
        return {"path": path, "n_features": n_features, "n_bytes": n_bytes}

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    file_stats = itertools.starmap(
        write_document, itertools.groupby(rows, key=lambda row: row[0])
    )
    for stats_batch in itertools.batched(file_stats, 10_000):
        yield pa.RecordBatch.from_pylist(list(stats_batch))


def _partitioned_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a writer that emits one file per small partition and splits large ones over tasks."""
    rebalanced_df = df.hint("rebalance", *partition_by)
    return rebalanced_df.write.partitionBy(*partition_by).option(
        "maxRecordsPerFile", MAX_ROWS_PER_FILE
    )
