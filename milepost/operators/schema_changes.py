"""Detect schema changes along version chains. No data rows are read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    count,
    expr,
    isnull,
    max_by,
    sort_array,
    struct,
    when,
)

from milepost.functions.column_types import fits_into
from milepost.model import SNAPSHOT_KEY
from milepost.operators.inventory import (
    attach_columns,
    collect_column_definitions,
    column_names,
)
from milepost.operators.joins import join_lookup


def diff_schemas(pairs: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the added and dropped column names for each pair, ignoring types and order."""
    return attach_columns(pairs, column_names(columns)).selectExpr(
        *SNAPSHOT_KEY,
        "prev_table_name",
        "array_except(columns, prev_columns) AS added",
        "array_except(prev_columns, columns) AS dropped",
        "columns != prev_columns AS schema_changed",
    )


def detect_definition_drift(pairs: DataFrame, columns: DataFrame) -> DataFrame:
    """Return each pair's shared columns whose type, nullability or order changed.

    Only shared columns are ranked, so adding or dropping a column does not affect the others.
    Most pairs have identical schemas and are filtered out before ranking.
    """
    schema_pairs = attach_columns(pairs, collect_column_definitions(columns))
    shared_columns = _match_columns(schema_pairs).filter(
        "old IS NOT NULL AND new IS NOT NULL"
    )
    partition_by = "PARTITION BY state, table_name"
    return shared_columns.selectExpr(
        *SNAPSHOT_KEY,
        "column_name",
        "old.column_type AS old_type",
        "new.column_type AS new_type",
        "old.column_not_null AS old_not_null",
        "new.column_not_null AS new_not_null",
        f"row_number() OVER ({partition_by} ORDER BY old.column_number, column_name) AS old_rank",
        f"row_number() OVER ({partition_by} ORDER BY new.column_number, column_name) AS new_rank",
    ).filter(
        "old_type != new_type OR old_not_null != new_not_null OR old_rank != new_rank"
    )


def find_breaking_changes(pairs: DataFrame, columns: DataFrame) -> DataFrame:
    """Return column changes that break consumers of the previous schema, with the ``reason``.

    Consumers rely on each column's presence, type and NOT NULL constraint. Adding or reordering
    columns and tightening their definitions are compatible changes.
    """
    old_type = col("old.column_type")
    new_type = col("new.column_type")
    reason = (
        when(isnull("new"), "DROPPED")
        .when(~fits_into(new_type, old_type), "TYPE_CHANGED")
        .when(expr("old.column_not_null AND NOT new.column_not_null"), "NOW_NULLABLE")
    )
    return (
        _match_columns(attach_columns(pairs, collect_column_definitions(columns)))
        .filter("old IS NOT NULL")
        .select(
            *SNAPSHOT_KEY,
            "column_name",
            old_type.alias("old_type"),
            new_type.alias("new_type"),
            reason.alias("reason"),
        )
        .filter("reason IS NOT NULL")
    )


def _match_columns(schema_pairs: DataFrame) -> DataFrame:
    """Return each column's ``old`` and ``new`` definition for pairs whose schemas differ."""
    unpivot_expr = (
        "stack(2, true, prev_columns, false, columns) AS (is_old, definitions)"
    )
    return (
        schema_pairs.filter("columns != prev_columns")
        .selectExpr(*SNAPSHOT_KEY, unpivot_expr)
        .selectExpr(*SNAPSHOT_KEY, "is_old", "explode(definitions) AS definition")
        .groupBy(*SNAPSHOT_KEY, "definition.column_name")
        .agg(
            expr("min(definition) FILTER (WHERE is_old) AS old"),
            expr("min(definition) FILTER (WHERE NOT is_old) AS new"),
        )
    )


def build_union_schema(snapshots: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the union of columns across each family's snapshots, with all their declared types."""
    family_sizes = snapshots.groupBy("family").agg(count("*").alias("family_size"))
    definitions = snapshots.join(
        columns.withColumnRenamed("table_schema", "state"), SNAPSHOT_KEY
    )
    column_stats = definitions.groupBy("family", "column_name").agg(
        count("*").alias("n_snapshots"),
        sort_array(collect_set("column_type")).alias("column_types"),
        max_by("column_type", struct("data_year", "stamp", "state")).alias(
            "newest_type"
        ),
        bool_and("column_not_null").alias("always_not_null"),
    )
    return join_lookup(column_stats, family_sizes, ["family"], costly=True).selectExpr(
        "family",
        "column_name",
        "n_snapshots",
        "column_types",
        "newest_type",
        "n_snapshots = family_size AS is_everywhere",
        "n_snapshots = family_size AND always_not_null AS is_required",
    )
