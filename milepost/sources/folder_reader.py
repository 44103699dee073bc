"""Read a lake of ``<state>/<table_name>`` folders in which each snapshot has its own schema."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    substring_index,
    try_url_decode,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from milepost.functions.values import quote_identifier
from milepost.model import SNAPSHOT_KEY, TABLE_KEY, DatasetFamily
from milepost.operators.chains import (
    discover_snapshots,
    link_versions,
    family_prefix_filter,
)
from milepost.operators.execution import materialize_with_metrics
from milepost.operators.inventory import collect_sorted_list
from milepost.operators.joins import join_lookup
from milepost.operators.stack import CONTENT_PREFIX, SnapshotStack, stack_snapshots
from milepost.sources import files
from milepost.sources.footers import file_columns, merge_file_columns

# The Parquet reader can losslessly widen a type to any later type in the same list.
_WIDENINGS = [
    ["smallint", "integer", "bigint"],
    ["smallint", "integer", "double precision"],
    ["real", "double precision"],
]
# Spark types for common SQL type names. Any other type is inferred from a sample file.
_SPARK_TYPES = {
    "boolean": BooleanType(),
    "smallint": ShortType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "real": FloatType(),
    "double precision": DoubleType(),
    "text": StringType(),
    "date": DateType(),
    "timestamp without time zone": TimestampNTZType(),
}
_FEW_FILES = 1_000_000


class SnapshotFolders:
    """Snapshot folders under a root path. Parquet footers are read once, on the executors."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._footers, self._seen = materialize_with_metrics(
            file_columns(spark, [root]).select("*", *_parse_table_path(col("path"))),
            n_files=expr("count_if(column_number = 1)"),
            least=coalesce(F.min("table_name"), lit("")),
            greatest=coalesce(F.max("table_name"), lit("")),
        )

    def columns(self) -> DataFrame:
        """Return the column inventory for all folders."""
        return merge_file_columns(self._footers, TABLE_KEY)

    def stack(self, family: DatasetFamily) -> SnapshotStack:
        """Discover a family's snapshot folders and union their rows by column name.

        Names, columns and each snapshot's ``n_rows`` come from paths and footers, so empty
        snapshots are included.
        """
        family_footers = self._footers.filter(family_prefix_filter([family]))
        family_files = family_footers.filter("column_number = 1")
        tables = family_files.groupBy(*TABLE_KEY).agg(F.sum("n_rows").alias("n_rows"))
        has_long_chains = self._seen["n_files"] > _FEW_FILES
        linked = link_versions(discover_snapshots(tables, [family]), has_long_chains)
        snapshots = linked.join(
            tables.withColumnRenamed("table_schema", "state"), SNAPSHOT_KEY
        )

        prefix = f"{family.name}_"
        is_only_family = all(
            self._seen[bound].startswith(prefix) for bound in ("least", "greatest")
        )
        path_glob = files.escape_glob(self._root) + (
            "" if is_only_family else f"/*/{prefix}*"
        )
        rows = join_lookup(
            _read_with_merged_schema(path_glob, family_footers),
            family_files.select("uri", *TABLE_KEY),
            ["uri"],
        )
        prefixed_family = replace(
            family, ignored=tuple(CONTENT_PREFIX + name for name in family.ignored)
        )
        columns = family_footers.select(*TABLE_KEY, "column_name").distinct()
        return stack_snapshots(snapshots, {prefixed_family: rows.drop("uri")}, columns)[
            0
        ]


def read_snapshot_folders(
    spark: SparkSession, root: str, family: DatasetFamily
) -> SnapshotStack:
    """Read one family's folders under ``root`` into a snapshot stack."""
    return SnapshotFolders(spark, root).stack(family)


def read_folder_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Read the column inventory for all ``<schema>/<table_name>`` folders under ``root``."""
    footers = file_columns(spark, [root]).select("*", *_parse_table_path(col("path")))
    return merge_file_columns(footers, TABLE_KEY)


def _read_with_merged_schema(path_glob: str, footers: DataFrame) -> DataFrame:
    """Read files with a merged schema and a source ``uri`` column. Missing columns are null.

    Uses Spark's native scan when each column's types can be widened to a common type. Otherwise,
    tasks read the files with Arrow and mixed-type columns are cast to strings for comparison.
    """
    column_types = _types_by_column(footers)
    if not column_types:
        return footers.select("uri")
    common_types = {
        name: _widest_common_type(spark_types)
        for name, spark_types in column_types.items()
    }
    if None in common_types.values():
        rows, content_columns = _read_by_type(footers, column_types)
        uri = col("uri")
    else:
        schema = StructType(
            [StructField(name, common_types[name]) for name in column_types]
        )
        rows = footers.sparkSession.read.schema(schema).parquet(
            path_glob, recursiveFileLookup=True
        )
        uri = col("_metadata.file_path")
        content_columns = {name: col(quote_identifier(name)) for name in column_types}
    prefixed_columns = (
        column.alias(CONTENT_PREFIX + name) for name, column in content_columns.items()
    )
    return rows.select(uri.alias("uri"), *prefixed_columns)


def _types_by_column(footers: DataFrame) -> dict[str, dict[str, DataType]]:
    """Map each lowercase column name to its stored types, as ``{SQL type: Spark type}``."""
    # Collects only one row per distinct column definition, regardless of the file count.
    definitions = (
        footers.groupBy("column_name", "column_type").agg(F.min("path")).collect()
    )
    column_types = defaultdict(dict)
    for name, sql_type, path in sorted(definitions):
        data_type = _SPARK_TYPES.get(sql_type)
        if data_type is None:
            data_type = (
                footers.sparkSession.read.parquet(files.escape_glob(path))
                .schema[name]
                .dataType
            )
        column_types[name.lower()][sql_type] = data_type
    return column_types


def _read_by_type(
    footers: DataFrame, column_types: dict[str, dict[str, DataType]]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return rows with one column per (name, type), and expressions that coalesce them by name."""
    schema = StructType().add("uri", StringType())
    content_columns = {}
    for name, spark_types in column_types.items():
        values = []
        for sql_type, data_type in spark_types.items():
            schema.add(f"{name} {sql_type}", data_type)
            value = col(quote_identifier(f"{name} {sql_type}"))
            values.append(
                value if len(spark_types) == 1 else _as_text(value, data_type)
            )
        content_columns[name] = coalesce(*values)

    column_entry = expr(
        "struct(column_number, lower(column_name) || ' ' || column_type AS name)"
    )
    file_layouts = footers.groupBy("path", "uri").agg(
        collect_sorted_list(column_entry)["name"].alias("slots")
    )
    repartitioned = file_layouts.repartition(
        footers.sparkSession.sparkContext.defaultParallelism
    )
    return (
        repartitioned.mapInArrow(
            partial(_read_files, schema=to_arrow_schema(schema)), schema
        ),
        content_columns,
    )


def _read_files(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    file_systems = files.ArrowFileSystems()
    for file in (file for batch in batches for file in batch.to_pylist()):
        file_system, path = file_systems.resolve(file["path"])
        with pq.ParquetFile(path, filesystem=file_system) as parquet_file:
            for rows in parquet_file.iter_batches():
                arrays_by_name = dict(
                    zip(file["slots"], rows.columns),
                    uri=pa.repeat(file["uri"], len(rows)),
                )
                columns = [
                    arrays_by_name.get(f.name, pa.nulls(len(rows))).cast(f.type)
                    for f in schema
                ]
                yield pa.record_batch(columns, schema=schema)


def _widest_common_type(spark_types: dict[str, DataType]) -> DataType | None:
    """Return the type that all the given types can be widened to, or None if incompatible."""
    for widening_order in [list(spark_types)[:1], *_WIDENINGS]:
        if set(spark_types) <= set(widening_order):
            return spark_types[max(spark_types, key=widening_order.index)]
    return None


def _as_text(value: Column, data_type: DataType) -> Column:
    """Cast a value to string, normalizing numbers so that equal values match across types."""
    if not isinstance(data_type, FractionalType):
        return value.cast("string")
    int_value = value.try_cast("bigint")
    trimmed = regexp_replace(value.cast("string"), r"(\.\d*[1-9])0+\z", "$1")
    return when(int_value == value, int_value.cast("string")).otherwise(trimmed)


def _parse_table_path(path: Column) -> list[Column]:
    """Extract the table key columns from the last two folder names in a file path."""
    return [
        _unescape(substring_index(substring_index(path, "/", depth), "/", 1)).alias(
            name
        )
        for name, depth in zip(TABLE_KEY, (-3, -2))
    ]


def _unescape(text: Column) -> Column:
    decoded = try_url_decode(F.replace(text, lit("+"), lit("%2B")))
    return coalesce(when(text.contains("%"), decoded), text)
