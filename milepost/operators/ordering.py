"""Row numbers and running aggregates that avoid processing a whole group in one task.

A plain window sorts each group in a single task. Here the rows are range-partitioned into blocks
that are processed independently, and only one summary row per block is combined across the group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from milepost.operators.execution import materialize

BLOCK_COLUMN = "_block"


def add_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], output_column: str, first: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers in the given order, starting at ``first``.

    The sorted rows are checkpointed first, so the numbering is stable across task retries.
    """
    sorted_rows = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                BLOCK_COLUMN: spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    # Collects only one row per shuffle partition, regardless of input size.
    block_stats = sorted(
        sorted_rows.groupBy(BLOCK_COLUMN).agg(count("*"), F.min("_place")).collect()
    )
    offsets = [0] * (block_stats[-1][BLOCK_COLUMN] + 1 if block_stats else 1)
    for block, n_rows, min_row_id in block_stats:
        offsets[block] = first - min_row_id
        first += n_rows
    row_number = col("_place") + get(lit(offsets), col(BLOCK_COLUMN))
    return sorted_rows.select(row_number.alias(output_column), *rows.columns)


def assign_range_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition by ``keys`` and ``order``, storing the partition ID in ``BLOCK_COLUMN``."""
    partitioned = rows.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()))


def add_running_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], sums: Mapping[str, str]
) -> DataFrame:
    """Add a running sum, including the current row, for each ``{name: column}`` in ``sums``.

    Requires non-null keys and a ``BLOCK_COLUMN`` that is non-decreasing in the sort order, such as
    the date when ordering by time, or the output of ``assign_range_blocks``.
    """

    def null_safe_add(preceding_sum: Column, local_sum: Column) -> Column:
        return coalesce(preceding_sum + local_sum, preceding_sum, local_sum)

    return _add_running_aggregates(rows, keys, order, sums, F.sum, null_safe_add)


def add_running_maxima(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    maxima: Mapping[str, str],
) -> DataFrame:
    """Add running maxima, ignoring nulls. See ``add_running_sums`` for input requirements."""
    return _add_running_aggregates(rows, keys, order, maxima, F.max, greatest)


def _add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, str],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    start = Window.unboundedPreceding
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy(BLOCK_COLUMN).rowsBetween(start, -1)
    )
    within_block = (
        Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order).rowsBetween(start, 0)
    )
    prefix_aggregates = (
        rows.groupBy(*keys, BLOCK_COLUMN)
        .agg(*(aggregate(column).alias(name) for name, column in columns.items()))
        .withColumns({name: aggregate(name).over(preceding_blocks) for name in columns})
    )
    results = {
        name: combine(col(name), aggregate(column).over(within_block))
        for name, column in columns.items()
    }
    return (
        rows.join(prefix_aggregates, [*keys, BLOCK_COLUMN])
        .withColumns(results)
        .drop(BLOCK_COLUMN)
    )
