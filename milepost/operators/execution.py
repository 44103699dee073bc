"""Shared operator utilities for checkpointing, unions and parallelism."""

import math
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count

from milepost.functions.values import quote_identifier
from milepost.session import ensure_shared_folder

_ROWS_PER_PART = 1_000_000
# Up to this many partitions, Spark by default writes shuffle data without buffering it in memory.
_MIN_PARTS = 200


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so it survives executor loss."""
    ensure_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return materialized, metrics["n_rows"]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores when it is small on disk but expensive per row.

    Spark splits a small file into about one partition per core, but row groups are not splittable,
    so most partitions are empty. Scans of large tables, with at least two partitions per core, are
    not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < 2 * cores else df


def count_row_occurrences(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``n_rows``.

    Intended for wide rows with few duplicates. A plain groupBy runs a partial aggregation in the
    scan tasks, so each holds its entire decompressed input. Here the rows are shuffled first, with
    the partition count scaled to the row count; Spark coalesces small partitions. The input is read
    twice, first only to count it.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        _MIN_PARTS, shuffle_partitions, math.ceil(rows.count() / _ROWS_PER_PART)
    )
    columns = [col(quote_identifier(name)) for name in rows.columns]
    rebalanced = rows.hint("rebalance", n_partitions, *columns)
    return rebalanced.groupBy(*columns).agg(count("*").alias("n_rows"))
