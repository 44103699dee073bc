"""Validate each snapshot's rows against the schema of the first snapshot in its chain.

Consumers depend on the first published schema, so its constraints apply even if a later snapshot
relaxes its own. Columns dropped from the later snapshot are not checked.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    struct,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType

from milepost.functions.column_types import INTEGER_RANGES, fixed_length, max_length
from milepost.model import SNAPSHOT_KEY, STATE_YEAR
from milepost.operators.execution import materialize_with_metrics
from milepost.operators.joins import join_lookup
from milepost.operators.stack import SnapshotStack


class _Rule(NamedTuple):
    """A validation rule that checks the SQL expression ``measure`` against two bounds."""

    name: str
    applies_to: type[DataType]
    measure: str


_RULES = [
    _Rule("required", DataType, "int({} IS NULL)"),
    _Rule("length", StringType, "length({})"),
    _Rule("range", IntegralType, "{}"),
]


def find_invalid_rows(stack: SnapshotStack, columns: DataFrame) -> DataFrame:
    """Return rows that fail a constraint, with their ``violations``. No data rows are shuffled."""
    all_checks = {
        f"declared['{field.name}'].{rule.name}": (field.name, rule)
        for field in stack.content_fields
        for rule in _RULES
        if isinstance(field.dataType, rule.applies_to)
    }
    constraints, is_declared = materialize_with_metrics(
        _get_declared_bounds(stack, columns),
        **{path: expr(f"bool_or({path}.high IS NOT NULL)") for path in all_checks},
    )
    # Skip undeclared checks, or the generated code would be too large for the JVM to compile.
    checks = {path: check for path, check in all_checks.items() if is_declared[path]}
    checks = checks or dict(
        [all_checks.popitem()]
    )  # A no-op check preserves the output schema.

    bounds, predicates = [], []
    for index, (path, (name, rule)) in enumerate(checks.items()):
        bounds.append(
            f"IF(array_contains(columns, '{name}'), {path}, NULL) AS bounds_{index}"
        )
        measure = rule.measure.format(name)
        predicates.append(
            f"({measure} < bounds_{index}.low OR {measure} > bounds_{index}.high)"
        )
    violations = ", ".join(
        f"IF({predicate}, struct('{name}' AS column_name, '{rule.name}' AS rule), NULL)"
        for (name, rule), predicate in zip(checks.values(), predicates)
    )
    snapshot_bounds = stack.snapshots.join(constraints, STATE_YEAR)
    return (
        join_lookup(
            stack.rows, snapshot_bounds.selectExpr(*SNAPSHOT_KEY, *bounds), SNAPSHOT_KEY
        )
        .filter(" OR ".join(predicates))
        .selectExpr(
            *stack.rows.columns, f"array_compact(array({violations})) AS violations"
        )
    )


def _get_declared_bounds(stack: SnapshotStack, columns: DataFrame) -> DataFrame:
    """Return a map from content column to declared bounds for each chain."""
    column_type = when(~col("column_type").endswith("[]"), col("column_type"))
    exact_length = fixed_length(column_type)
    by_rule = struct(
        when(col("column_not_null"), _bounds(0, 0)).alias("required"),
        _bounds(exact_length, coalesce(exact_length, max_length(column_type))).alias(
            "length"
        ),
        when(column_type == "smallint", _bounds(*INTEGER_RANGES["smallint"])).alias(
            "range"
        ),
    )
    baselines = stack.snapshots.filter("chain_position = 0").select(
        *SNAPSHOT_KEY, "data_year"
    )
    return (
        stack.attach(
            columns.withColumnRenamed("table_schema", "state"), baselines, SNAPSHOT_KEY
        )
        .filter(col("column_name").isin(stack.content))
        .groupBy(*STATE_YEAR)
        .agg(
            map_from_entries(collect_list(struct("column_name", by_rule))).alias(
                "declared"
            )
        )
    )


def _bounds(low: Column | int, high: Column | int) -> Column:
    return struct(lit(low).alias("low"), lit(high).alias("high"))
