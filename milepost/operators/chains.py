"""Discover snapshots by table name and link them into version chains.

A chain contains the snapshots of one family, state and year, ordered lexicographically by
version stamp.
"""

import datetime
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, substring, when

from milepost.functions import names
from milepost.model import TABLE_KEY, DatasetFamily
from milepost.operators.joins import join_lookup

CHAIN_KEY = ["family", "state", "data_year"]
_PARTITION_BY_CHAIN = "PARTITION BY family, state, data_year"


def family_prefix_filter(families: Sequence[DatasetFamily]) -> Column:
    """Build a family prefix predicate on ``table_name`` that supports Parquet pushdown."""
    return reduce(or_, (col("table_name").startswith(f"{f.name}_") for f in families))


def discover_snapshots(
    listing: DataFrame, families: Sequence[DatasetFamily] | None = None
) -> DataFrame:
    """Find the snapshots in a table listing, optionally filtered by family.

    Tables with the same family, state, year and stamp, such as an original and its ``_bak`` copy,
    are deduplicated. The name that sorts first is canonical and ``n_copies`` counts the others.
    """
    tables = _filter_versioned_tables(listing)
    family = col("family")
    if families is not None:
        tables = tables.filter(
            family_prefix_filter(families) & family.isin([f.name for f in families])
        )
    return (
        tables.groupBy(*CHAIN_KEY, "stamp")
        .agg(
            F.min("table_name").alias("table_name"), (count("*") - 1).alias("n_copies")
        )
        .withColumn("stamp_time", names.stamp_time(col("stamp"), family))
    )


def classify_tables(listing: DataFrame) -> DataFrame:
    """Assign each listed table a ``role``: SNAPSHOT, COPY, NOT_A_STATE or UNVERSIONED.

    For SNAPSHOT and COPY, ``held_by`` is the name of the snapshot's canonical table.
    """
    version_key = [*CHAIN_KEY, "stamp"]
    canonical_tables = discover_snapshots(listing).selectExpr(
        *version_key, "table_name AS held_by"
    )
    versioned = join_lookup(
        _filter_versioned_tables(listing), canonical_tables, version_key
    ).selectExpr(
        "state AS table_schema",
        "table_name",
        "IF(table_name = held_by, 'SNAPSHOT', 'COPY') AS role",
        "family",
        "data_year",
        "stamp",
        "held_by",
    )
    has_snapshot_name = names.is_snapshot_name(col("table_name"))
    role = when(has_snapshot_name, "NOT_A_STATE").otherwise("UNVERSIONED")
    unversioned = listing.filter(~_is_versioned()).select(
        *TABLE_KEY, role.alias("role")
    )
    return versioned.unionByName(unversioned, allowMissingColumns=True)


def _is_versioned() -> Column:
    return names.is_state(col("table_schema")) & names.is_snapshot_name(
        col("table_name")
    )


def _filter_versioned_tables(listing: DataFrame) -> DataFrame:
    table_name = col("table_name")
    tables = listing.filter(_is_versioned()).select(
        names.extract_family(table_name).alias("family"),
        col("table_schema").alias("state"),
        names.extract_year(table_name).alias("data_year"),
        "table_name",
    )
    return tables.withColumn(
        "stamp", names.extract_version_stamp(table_name, col("family"))
    )


def link_versions(snapshots: DataFrame, long_chains: bool = True) -> DataFrame:
    """Add each snapshot's position in its chain and its ``year_version``.

    ``prev_table_name`` identifies the predecessor, ``chain_position`` is zero-based and
    ``is_latest`` flags the last snapshot.

    Args:
        snapshots: The output of ``discover_snapshots``.
        long_chains: Whether a chain may be too large for one task. If true, windows are also
            partitioned by day, and one summary row per day links the partitions. A caller that
            has checked the size of the listing can disable this to save three stages.
    """
    if not long_chains:
        return number_versions(snapshots).selectExpr(
            *snapshots.columns,
            f"lag(table_name) OVER ({_PARTITION_BY_CHAIN} ORDER BY stamp) AS prev_table_name",
            "year_version",
            f"row_number() OVER ({_PARTITION_BY_CHAIN} ORDER BY stamp) - 1 AS chain_position",
            f"lead(stamp) OVER ({_PARTITION_BY_CHAIN} ORDER BY stamp) IS NULL AS is_latest",
        )
    snapshots_with_day = snapshots.withColumn(
        "day", substring("stamp", 1, len("yyyyMMdd"))
    )
    intraday_window = f"({_PARTITION_BY_CHAIN}, day ORDER BY stamp)"
    return snapshots_with_day.join(
        _link_days(snapshots_with_day), [*CHAIN_KEY, "day"]
    ).selectExpr(
        *snapshots.columns,
        f"coalesce(lag(table_name) OVER {intraday_window}, last_before) AS prev_table_name",
        "year_version",
        f"int(n_before + row_number() OVER {intraday_window} - 1) AS chain_position",
        f"is_last_day AND lead(stamp) OVER {intraday_window} IS NULL AS is_latest",
    )


def _link_days(snapshots_with_day: DataFrame) -> DataFrame:
    daily_summaries = snapshots_with_day.groupBy(*CHAIN_KEY, "day").agg(
        count("*").alias("n"), max_by("table_name", "stamp").alias("last_table")
    )
    chain_window = f"({_PARTITION_BY_CHAIN} ORDER BY day)"
    return number_versions(daily_summaries).selectExpr(
        *CHAIN_KEY,
        "day",
        "year_version",
        f"sum(n) OVER {chain_window} - n AS n_before",
        f"lag(last_table) OVER {chain_window} AS last_before",
        f"lead(day) OVER {chain_window} IS NULL AS is_last_day",
    )


def number_versions(snapshots: DataFrame) -> DataFrame:
    """Add ``year_version``, the zero-based dense rank of the year within its family and state.

    The catalog uses this as a view's version. All snapshots in a chain share the same value.
    """
    rank_sql = "dense_rank() OVER (PARTITION BY family, state ORDER BY data_year)"
    return snapshots.selectExpr("*", f"{rank_sql} - 1 AS year_version")


def get_snapshots_as_of(snapshots: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Return the latest ``table_name`` in each chain as of a timezone-naive timestamp."""
    is_available = col("stamp_time") <= lit(as_of.isoformat()).cast("timestamp_ntz")
    latest_table = max_by("table_name", struct("stamp_time", "stamp")).alias(
        "table_name"
    )
    return snapshots.filter(is_available).groupBy(*CHAIN_KEY).agg(latest_table)


def get_snapshot_pairs(snapshots: DataFrame) -> DataFrame:
    """Return the linked snapshots that have a predecessor, one row per consecutive pair."""
    return snapshots.filter("prev_table_name IS NOT NULL")
