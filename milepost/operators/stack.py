"""A dataset family's snapshot metadata, paired with the combined rows of all its snapshots."""

import itertools
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    conv,
    create_map,
    explode,
    expr,
    flatten,
    lit,
    ntile,
    shiftleft,
    shiftright,
    struct,
    substring,
    to_json,
)
from pyspark.sql.types import StructField

from milepost.functions.json_text import parse_strict
from milepost.functions.values import (
    canonicalize,
    contains_map_or_variant,
    quote_identifier,
)
from milepost.model import SNAPSHOT_KEY, STATE_YEAR, DatasetFamily
from milepost.operators.chains import family_prefix_filter, get_snapshot_pairs
from milepost.operators.execution import materialize_with_metrics
from milepost.operators.inventory import attach_columns, column_names
from milepost.operators.joins import fits_broadcast, join_lookup

SNAPSHOT_ID_KEY = ["snapshot_id"]
# Prefix for source file columns, such as ``state``, that could collide with internal columns.
CONTENT_PREFIX = "file:"
_POSITION_BITS = 32
_RANGES_PER_YEAR = 4
_MAX_RANGES = 64

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class SnapshotStack:
    """Centralizes joins between the large row table and the small snapshot metadata table.

    Attributes:
        family: The dataset family that the snapshots belong to.
        snapshots: One row per snapshot, as returned by ``link_versions``, plus ``snapshot_id``.
            IDs are ordered by state, year and version stamp and are consecutive within a chain, so
            the predecessor is ``snapshot_id - 1``. The ID replaces the table name as the shuffle
            key. If a column inventory was provided, also includes ``columns``, ``prev_columns``
            and ``schema_changed``.
        rows: The rows of all tables, including copies, keyed by ``state`` and ``table_name``.
        is_small: Whether ``snapshots``, with all its columns, was measured to be small enough to
            broadcast.
    """

    family: DatasetFamily
    snapshots: DataFrame
    rows: DataFrame
    is_small: bool

    @cached_property
    def content_fields(self) -> list[StructField]:
        """The fields used to compare rows."""
        excluded = {*SNAPSHOT_KEY, *self.family.ignored}
        return [field for field in self.rows.schema if field.name not in excluded]

    @property
    def content(self) -> list[str]:
        """The names of ``content_fields``."""
        return [field.name for field in self.content_fields]

    @property
    def attributes(self) -> list[str]:
        """The segment attribute columns: all content columns except ``tmc``."""
        return [name for name in self.content if name != "tmc"]

    @property
    def pairs(self) -> DataFrame:
        """The snapshots that have a predecessor."""
        return get_snapshot_pairs(self.snapshots)

    @property
    def latest(self) -> DataFrame:
        """The latest snapshot of each chain."""
        return self.snapshots.filter("is_latest")

    def with_rows(
        self, df: DataFrame, json_columns: Sequence[str] = ()
    ) -> "SnapshotStack":
        """Return a copy with ``df`` as its rows, which may hold maps, structs and JSON strings."""
        return replace(self, rows=comparable_rows(df, json_columns))

    def narrowed_to(
        self, snapshots: DataFrame, with_predecessors: bool = True
    ) -> "SnapshotStack":
        """Return a stack pruned for reading these snapshots and, by default, their predecessors.

        The filter uses a few table name ranges per year, regardless of the number of snapshots.
        Parquet statistics then allow data skipping even if the table is not partitioned.
        """
        names = (
            ["table_name", "prev_table_name"] if with_predecessors else ["table_name"]
        )
        tables = snapshots.select(
            *STATE_YEAR, explode(array(*names)).alias("table_name")
        )
        return replace(
            self,
            rows=self.rows.filter(_build_pruning_filter(tables.dropna(), self.family)),
        )

    def attach(
        self,
        df: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        costly: bool = True,
    ) -> DataFrame:
        """Like ``join_lookup``, for a lookup table with one or two rows per snapshot.

        If the full snapshot table is small, the lookup is broadcast without a size check. Otherwise
        its size is checked separately, because names and IDs are much narrower than that table.
        """
        if self.is_small:
            return df.join(broadcast(lookup), list(keys), how)
        return join_lookup(df, lookup, keys, how, costly)

    def rows_of(
        self, snapshots: DataFrame, carry: Sequence[str] = ("snapshot_id",)
    ) -> DataFrame:
        """Return the rows of the given snapshots, joined with the snapshot columns in ``carry``.

        If the rows are partitioned by table, partition pruning skips other snapshots' files.
        """
        # Dynamic partition pruning requires a selective filter on the small side of the join.
        selected = snapshots.filter(family_prefix_filter([self.family])).select(
            *SNAPSHOT_KEY, *carry
        )
        return self.attach(self.rows, selected, SNAPSHOT_KEY, costly=False)

    def rows_of_pairs(self, pairs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return the rows of both snapshots in each pair, using a single scan.

        Both sides get the later ``snapshot_id`` and are distinguished by ``is_previous``.
        """
        unpivot = "stack(2, prev_table_name, true, table_name, false) AS (table_name, is_previous)"
        sides = pairs.selectExpr("state", "snapshot_id", *carry, unpivot)
        return self.rows_of(sides, ["snapshot_id", "is_previous", *carry])

    def segments_of(
        self,
        snapshots: DataFrame,
        columns: Sequence[str],
        by: Sequence[str] = ("snapshot_id",),
    ) -> DataFrame:
        """Return one row per snapshot and non-null ``tmc``, with the given content columns.

        Rows that share a TMC code are deduplicated by keeping the first in content sort order.
        ``by`` must uniquely identify each of the given snapshots.
        """
        carry = [name for name in by if name not in SNAPSHOT_KEY]
        rows = self.rows_of(snapshots, carry).filter("tmc IS NOT NULL")
        deduped = rows.groupBy("tmc", *by).agg(
            F.min(self.sort_key(columns)).alias("least")
        )
        return deduped.select(*by, "tmc", *(f"least.{name}" for name in columns))

    def latest_segments(self, columns: Sequence[str]) -> DataFrame:
        """Return the segments of each chain's latest snapshot, by ``state`` and ``data_year``."""
        return self.segments_of(self.latest, columns, by=STATE_YEAR)

    def sort_key(self, columns: Sequence[str]) -> Column:
        """Build a struct that sorts a segment's rows by content and includes the given columns.

        Columns after the last requested one cannot affect the result, so they are never read.
        """
        last_index = max(self.content.index(name) for name in columns)
        return struct(
            *(name for name in self.content[: last_index + 1] if name != "tmc")
        )

    def with_snapshot(
        self, results: DataFrame, columns: Sequence[str] = SNAPSHOT_KEY
    ) -> DataFrame:
        """Replace ``snapshot_id`` in row-level results with snapshot ``columns``, placed first."""
        joined = self.attach(
            results, self.snapshots.select("snapshot_id", *columns), SNAPSHOT_ID_KEY
        )
        return joined.select(
            *columns, *map(quote_identifier, results.drop("snapshot_id").columns)
        )

    def content_among(self, names: Column | str) -> Column:
        """Filter an array of column names to the content columns."""
        return array_intersect(names, lit(self.content))


def stack_snapshots(
    snapshots: DataFrame,
    rows: Mapping[DatasetFamily, DataFrame],
    columns: DataFrame | None = None,
) -> list[SnapshotStack]:
    """Materialize the snapshots and check their size once, then build a stack for each family.

    Args:
        snapshots: The snapshots of all families, from ``link_versions``.
        rows: Each family's combined rows, keyed by ``table_schema`` and ``table_name``.
        columns: The tables' current column inventory, for jobs that compare column names.
    """
    missing_column = lit(None).cast("string")
    if columns is not None:
        file_columns = {
            family.name: [
                name.removeprefix(CONTENT_PREFIX).lower() for name in df.columns
            ]
            for family, df in rows.items()
        }
        file_columns = create_map(*map(lit, itertools.chain(*file_columns.items())))[
            col("family")
        ]
        missing_column = array_min(
            array_except(expr("transform(columns, c -> lower(c))"), file_columns)
        )
        table_columns = column_names(columns.filter(family_prefix_filter(list(rows))))
        changed = expr("prev_table_name IS NOT NULL AND columns != prev_columns")
        snapshots = attach_columns(snapshots, table_columns).withColumn(
            "schema_changed", changed
        )
    snapshots, metrics = materialize_with_metrics(
        snapshots.withColumn("snapshot_id", _snapshot_id()),
        is_small=fits_broadcast(snapshots, "*"),
        lacking=F.min(missing_column),
    )
    if metrics["lacking"] is not None:
        log.warning(
            "The declared column %r is in no file and is not compared",
            metrics["lacking"],
        )
    return [
        SnapshotStack(
            family,
            snapshots.filter(col("family") == family.name),
            comparable_rows(df).withColumnRenamed("table_schema", "state"),
            metrics["is_small"],
        )
        for family, df in rows.items()
    ]


def comparable_rows(df: DataFrame, json_columns: Sequence[str] = ()) -> DataFrame:
    """Canonicalize maps, variants and the given JSON string columns so they compare by value.

    Invalid JSON is left unchanged, so different invalid strings remain distinct.
    """
    canonical_columns = {
        field.name: canonicalize(col(quote_identifier(field.name)), field.dataType)
        for field in df.schema
        if contains_map_or_variant(field.dataType)
    }
    for name in json_columns:
        text = col(quote_identifier(name))
        canonical_columns[name] = coalesce(to_json(parse_strict(text)), text)
    return df.withColumns(canonical_columns)


def get_chain_id(snapshot_id: Column | str = "snapshot_id") -> Column:
    """Return the ID shared by all snapshots in the same chain."""
    return shiftright(snapshot_id, _POSITION_BITS)


def get_first_snapshot_id(snapshot_id: Column | str = "snapshot_id") -> Column:
    """Return the ID of the first snapshot in the same chain."""
    return shiftleft(get_chain_id(snapshot_id), _POSITION_BITS)


def _build_pruning_filter(tables: DataFrame, family: DatasetFamily) -> Column:
    """Build a bounded-size predicate on ``state`` and ``table_name`` that covers all ``tables``."""
    day = substring("table_name", 1, len(f"{family.name}_yyyy_vyyyyMMdd")).alias("day")
    daily_ranges = tables.groupBy("data_year", day).agg(
        F.min("table_name").alias("first"),
        F.max("table_name").alias("last"),
        collect_set("state").alias("states"),
    )
    bucket = ntile(_RANGES_PER_YEAR).over(
        Window.partitionBy("data_year").orderBy("day")
    )
    buckets = daily_ranges.withColumn("part", bucket).groupBy("data_year", "part")
    states = array_distinct(flatten(collect_set("states")))
    # Safe to collect: a few rows per year, with at most 676 states each.
    ranges = sorted(buckets.agg(F.min("first"), F.max("last"), states).collect())

    condition = lit(False)
    for batch in itertools.batched(ranges, math.ceil(len(ranges) / _MAX_RANGES) or 1):
        _, _, lower_bounds, upper_bounds, states = zip(*batch)
        in_range = col("table_name").between(lower_bounds[0], upper_bounds[-1])
        # State codes are two letters, so they need no escaping.
        condition |= in_range & expr(
            f"state IN ({str(sorted(set().union(*states)))[1:-1]})"
        )
    return condition


def _snapshot_id() -> Column:
    chain_id = conv("state", 36, 10).cast("bigint") * 10_000 + col("data_year")
    return shiftleft(chain_id, _POSITION_BITS) + col("chain_position")
