"""The column inventory: one row per declared column of every relation in the lake."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    size,
    sort_array,
    struct,
    when,
)

from milepost.model import TABLE_KEY


def live_columns(inventory: DataFrame) -> DataFrame:
    """Filter out dropped columns and system columns (those with a non-positive position)."""
    return inventory.filter("NOT is_dropped AND column_number > 0").drop("is_dropped")


def collect_sorted_list(value: Column | str) -> Column:
    """Collect a relation's non-null values into a sorted array, bounded by its column count."""
    return sort_array(collect_list(value))


def collect_required_columns() -> Column:
    """Collect the sorted names of a relation's NOT NULL columns, or null if it has none."""
    names = collect_sorted_list(when(col("column_not_null"), col("column_name")))
    return when(size(names) > 0, names)


def column_names(columns: DataFrame) -> DataFrame:
    """Return one row per relation, with its sorted column names in ``columns``."""
    return columns.groupBy(*TABLE_KEY).agg(
        collect_sorted_list("column_name").alias("columns")
    )


def collect_column_definitions(columns: DataFrame) -> DataFrame:
    """Return one row per relation, with its column definitions in schema order in ``columns``."""
    definition = struct(
        "column_number", "column_name", "column_type", "column_not_null"
    )
    return columns.groupBy(*TABLE_KEY).agg(
        collect_sorted_list(definition).alias("columns")
    )


def attach_columns(snapshots: DataFrame, relations: DataFrame) -> DataFrame:
    """Add ``columns`` and the predecessor's ``prev_columns`` to linked snapshots.

    ``relations`` comes from ``column_names`` or ``collect_column_definitions``. Tables missing from
    the inventory get an empty array.
    """
    current = relations.toDF("state", "table_name", "columns")
    previous = relations.toDF("state", "prev_table_name", "prev_columns")
    return (
        snapshots.join(current, ["state", "table_name"], "left")
        .join(previous, ["state", "prev_table_name"], "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("columns", "prev_columns")}
        )
    )
