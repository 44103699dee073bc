"""Validate unique, not-null, foreign-key and allowed-value constraints, which files do not enforce.

As in SQL, nulls only violate not-null constraints. Rows are counted per key before any join, so
keys with many violating rows do not cause skew.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, lit

from milepost.operators.execution import union_all

TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Unique:
    """Require the columns to form a unique key across the union of the tables."""

    name: str
    tables: Sequence[str]
    columns: Sequence[str]

    def offending_keys(self, read_table: TableReader) -> DataFrame:
        """Return the duplicate keys with their row ``count``."""
        keys = _union_tables(read_table, self.tables, self.columns)
        non_null_keys = keys.filter(reduce(and_, map(isnotnull, self.columns)))
        return non_null_keys.groupBy(*self.columns).count().filter("count > 1")


@dataclass(frozen=True)
class NotNull:
    """Require the column to be non-null. Violations are grouped by ``report_by``."""

    name: str
    tables: Sequence[str]
    column: str
    report_by: Sequence[str] = ()

    def offending_keys(self, read_table: TableReader) -> DataFrame:
        """Return the ``report_by`` groups that contain nulls, with their null ``count``."""
        df = _union_tables(read_table, self.tables, [self.column, *self.report_by])
        null_rows = df.filter(isnull(self.column))
        return null_rows.groupBy(*self.report_by).count().filter("count > 0")


@dataclass(frozen=True)
class ForeignKey:
    """Require every value of the column to exist in the referenced column of the parent table."""

    name: str
    table: str
    column: str
    parent_table: str
    parent_column: str

    def offending_keys(self, read_table: TableReader) -> DataFrame:
        """Return the orphaned keys with their row ``count``."""
        parent_keys = read_table(self.parent_table).select(
            col(self.parent_column).alias(self.column)
        )
        value_counts = _value_counts(read_table(self.table), self.column)
        return value_counts.join(parent_keys.distinct(), self.column, "left_anti")


@dataclass(frozen=True)
class AllowedValues:
    """Require every value of the column to be in a fixed list."""

    name: str
    table: str
    column: str
    values: Sequence[Any]

    def offending_keys(self, read_table: TableReader) -> DataFrame:
        """Return the disallowed values with their row ``count``."""
        value_counts = _value_counts(read_table(self.table), self.column)
        return value_counts.filter(~col(self.column).isin(*self.values))


Rule = Unique | NotNull | ForeignKey | AllowedValues
_RULE_KINDS = {
    "unique": Unique,
    "not_null": NotNull,
    "foreign_key": ForeignKey,
    "allowed_values": AllowedValues,
}


def rule_from_settings(settings: Mapping[str, Any]) -> Rule:
    """Build a rule from a JSON rules file entry containing its ``kind`` and fields."""
    fields = dict(settings)
    kind = fields.pop("kind", None)
    if kind not in _RULE_KINDS:
        raise ValueError(
            f"A rule's kind must be one of {sorted(_RULE_KINDS)}, not {kind!r}"
        )
    return _RULE_KINDS[kind](**fields)


def constraint_violations(read_table: TableReader, rules: Iterable[Rule]) -> DataFrame:
    """Return one row per rule and violating key, with ``rule``, ``key_text`` and ``n_rows``."""
    violations = []
    for rule in rules:
        keys = rule.offending_keys(read_table)
        key_parts = (col(name).cast("string") for name in keys.columns[:-1])
        key_text = concat_ws("|", *key_parts).alias("key_text")
        violations.append(keys.select(lit(rule.name).alias("rule"), key_text, "count"))
    if not violations:
        raise ValueError("At least one rule is needed")
    # Distinct keys can collide on key_text if their values contain the separator.
    grouped_violations = union_all(violations).groupBy("rule", "key_text")
    return grouped_violations.agg(F.sum("count").alias("n_rows"))


def _union_tables(
    read_table: TableReader, tables: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return union_all(read_table(table).select(*columns) for table in tables)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.filter(isnotnull(column)).groupBy(column).count()
