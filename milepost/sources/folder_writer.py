"""Write snapshots to a lake of ``<state>/<table_name>`` folders, each with its own schema.

Spark's writer supports one schema per job, which would require one scan per distinct schema.
Instead, Spark partitions the rows and the tasks write the files with Arrow in a single pass.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    lit,
    struct,
    when,
)

from milepost.model import SNAPSHOT_KEY
from milepost.operators.batches import iter_chunks, split_on_value_change
from milepost.operators.chains import family_prefix_filter
from milepost.operators.execution import materialize, union_all
from milepost.operators.inventory import collect_sorted_list
from milepost.operators.stack import SnapshotStack
from milepost.sources import files

_BIGINT_SUFFIX = "L"
_ROW_GROUP_ROWS = 500_000


def write_snapshot_folders(
    stacks: Sequence[SnapshotStack], columns: DataFrame, root: str
) -> DataFrame:
    """Write each snapshot's live columns under a new ``root`` and return a file manifest.

    Integer columns declared as ``bigint`` are widened to 64 bits. Empty snapshots still get a file
    to preserve their schema. A ``_SUCCESS`` marker is added to the root after all files are written.
    """
    spark = columns.sparkSession
    if files.exists(spark, root):
        raise FileExistsError(
            f"{root} exists; snapshot folders are only written to a new place"
        )
    manifests = [
        _write_stack(stack, columns, files.qualify_path(spark, root))
        for stack in stacks
    ]
    files.create_text(spark, f"{root}/_SUCCESS", "")
    return union_all(manifests)


def _write_stack(stack: SnapshotStack, columns: DataFrame, root: str) -> DataFrame:
    stored = stack.rows.drop(*SNAPSHOT_KEY).columns
    layouts = materialize(_encode_column_layouts(stack, columns, stored))
    rows = stack.rows_of(layouts, ["snapshot_id", "layout"]).withColumn(
        "is_row", lit(True)
    )
    write_partition = partial(_write_files, root=root, stored=stored)
    return materialize(
        rows.unionByName(
            layouts.withColumn("is_row", lit(False)), allowMissingColumns=True
        )
        .hint("rebalance", "snapshot_id")
        .sortWithinPartitions("snapshot_id")
        .mapInArrow(
            write_partition,
            "state string, table_name string, path string, n_rows bigint",
        )
    )


def _encode_column_layouts(
    stack: SnapshotStack, columns: DataFrame, stored: list[str]
) -> DataFrame:
    """Encode each snapshot's columns as 1-based positions in ``stored``, e.g. ``1 2 16L``.

    The encoding is compact because it is attached to every row.
    """
    position = concat(
        array_position(lit(stored), col("column_name")).cast("string"),
        when(col("column_type") == "bigint", _BIGINT_SUFFIX).otherwise(""),
    )
    positions = collect_sorted_list(
        struct("column_number", "column_name", position.alias("place"))
    )["place"]
    family_columns = columns.filter(
        family_prefix_filter([stack.family]) & col("column_name").isin(stored)
    )
    return (
        stack.attach(
            family_columns.withColumnRenamed("table_schema", "state"),
            stack.snapshots,
            SNAPSHOT_KEY,
        )
        .groupBy(*SNAPSHOT_KEY, "snapshot_id")
        .agg(array_join(positions, " ").alias("layout"))
    )


def _write_files(
    batches: Iterable[pa.RecordBatch], root: str, stored: list[str]
) -> Iterator[pa.RecordBatch]:
    """Write one file per snapshot in this partition. Task retries overwrite the same files."""
    file_system, base_path = files.ArrowFileSystems().resolve(root)
    file_name = f"part-{TaskContext.get().partitionId():05d}.parquet"
    slices = (
        batch_slice
        for batch in batches
        for batch_slice in split_on_value_change(batch, "snapshot_id")
    )
    for _, snapshot_slices in groupby(
        slices, key=lambda batch_slice: batch_slice["snapshot_id"][0].as_py()
    ):
        first_slice = next(snapshot_slices)
        state, table_name, layout = (
            first_slice[c][0].as_py() for c in (*SNAPSHOT_KEY, "layout")
        )
        schema = pa.schema(
            _resolve_field(first_slice.schema, stored, position)
            for position in layout.split()
        )
        folder = f"{state}/{quote(table_name, safe='')}"
        temp_path = f"{base_path}/{folder}/.{uuid.uuid4().hex}"
        n_rows = 0
        file_system.create_dir(f"{base_path}/{folder}")
        with pq.ParquetWriter(temp_path, schema, filesystem=file_system) as writer:
            for chunk in iter_chunks(
                chain([first_slice], snapshot_slices), _ROW_GROUP_ROWS
            ):
                rows = chunk.filter(chunk["is_row"]).select(schema.names).cast(schema)
                writer.write_table(rows)
                n_rows += len(rows)
        file_system.move(temp_path, f"{base_path}/{folder}/{file_name}")
        manifest_entry = {
            "state": state,
            "table_name": table_name,
            "path": f"{root}/{folder}/{file_name}",
        }
        yield pa.RecordBatch.from_pylist([manifest_entry | {"n_rows": n_rows}])


def _resolve_field(schema: pa.Schema, stored: list[str], position: str) -> pa.Field:
    field = schema.field(stored[int(position.removesuffix(_BIGINT_SUFFIX)) - 1])
    needs_widening = position.endswith(_BIGINT_SUFFIX) and pa.types.is_integer(
        field.type
    )
    return field.with_type(pa.int64()) if needs_widening else field
