"""Exact snapshot statistics: column profiles, row counts, distribution drift and coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    median,
    posexplode,
    sort_array,
    struct,
    when,
    year,
)
from pyspark.sql.types import NumericType

from milepost.functions.values import finite_or_null, total
from milepost.model import SNAPSHOT_KEY, STATE_YEAR
from milepost.operators.execution import materialize
from milepost.operators.joins import join_lookup
from milepost.operators.ordering import assign_range_blocks, add_running_sums
from milepost.operators.row_changes import count_rows
from milepost.operators.stack import SNAPSHOT_ID_KEY, SnapshotStack

# Volume anomaly thresholds, as multiples of the median row count of the snapshot's chain.
SHRUNK_BELOW, SWOLLEN_ABOVE = 0.5, 1.5


def column_profiles(stack: SnapshotStack) -> DataFrame:
    """Compute null count, distinct count, min and max per snapshot and declared content column.

    Value counts for all columns are computed in one pass. The value is part of the shuffle key, so
    the distinct values of a large snapshot are never collected in one task.
    """
    stack_args = []
    for index, field in enumerate(stack.content_fields):
        is_numeric = isinstance(field.dataType, NumericType)
        number, text = (field.name, "NULL") if is_numeric else ("NULL", field.name)
        stack_args.append(f"{index}, double({number}), string({text})")
    unpivot = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (position, number, text)"
    )
    values = stack.rows_of(stack.snapshots).selectExpr("snapshot_id", unpivot)
    profiles = (
        values.groupBy(*values.columns)
        .count()
        .groupBy("snapshot_id", "position")
        .agg(
            F.sum("count").alias("n_rows"),
            expr("sum(IF(number IS NULL AND text IS NULL, count, 0)) AS n_null"),
            expr("count(number) + count(text) AS n_distinct"),
            F.min(finite_or_null("number")).alias("min_number"),
            F.max(finite_or_null("number")).alias("max_number"),
            F.min("text").alias("min_text"),
            F.max("text").alias("max_text"),
        )
    )
    indexed_names = posexplode(lit(stack.content)).alias("position", "column_name")
    declared_columns = (
        stack.snapshots.select("*", indexed_names)
        .filter("array_contains(columns, column_name)")
        .select("snapshot_id", "position", *SNAPSHOT_KEY, "column_name")
    )
    return (
        declared_columns.join(profiles, ["snapshot_id", "position"], "left")
        .fillna(0, ["n_rows", "n_null", "n_distinct"])
        .drop("snapshot_id", "position")
    )


def detect_volume_anomalies(stack: SnapshotStack) -> DataFrame:
    """Classify each snapshot by comparing its row count with the median of its chain."""
    row_counts = materialize(count_rows(stack, stack.snapshots))
    medians = row_counts.groupBy(*STATE_YEAR).agg(
        median("n_rows").alias("chain_median")
    )
    previous = row_counts.selectExpr(
        "snapshot_id + 1 AS snapshot_id", "n_rows AS n_previous"
    )
    joined = stack.attach(
        stack.attach(row_counts, previous, SNAPSHOT_ID_KEY, "left"), medians, STATE_YEAR
    )
    return joined.selectExpr(
        *SNAPSHOT_KEY,
        "n_rows",
        "n_previous",
        "chain_median",
        f"""CASE WHEN n_rows = 0 THEN 'EMPTY'
                 WHEN n_rows < {SHRUNK_BELOW} * chain_median THEN 'SHRUNK'
                 WHEN n_rows > {SWOLLEN_ABOVE} * chain_median THEN 'SWOLLEN'
                 ELSE 'NORMAL' END AS status""",
    )


def compute_distribution_drift(
    stack: SnapshotStack, columns: Sequence[str]
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance per snapshot pair and numeric column.

    Cumulative counts are computed over range partitions of the distinct values, so a large pair is
    not sorted in one task. The distance is null if either snapshot has no finite values.
    """
    keys = ["snapshot_id", "position"]
    values = array(*(finite_or_null(name).cast("double") for name in columns))
    frequencies = (
        stack.rows_of_pairs(stack.pairs)
        .select(
            "snapshot_id", "is_previous", posexplode(values).alias("position", "value")
        )
        .filter("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(
            expr("count_if(is_previous) AS old"),
            expr("count_if(NOT is_previous) AS new"),
        )
    )
    blocks = assign_range_blocks(frequencies, keys, ["value"])
    sample_sizes = blocks.groupBy(*keys).agg(
        F.sum("old").alias("n_previous"), F.sum("new").alias("n_current")
    )
    cdf_diff = (
        "abs(try_divide(old_so_far, n_previous) - try_divide(new_so_far, n_current))"
    )
    cumulative = add_running_sums(
        blocks, keys, ["value"], {"old_so_far": "old", "new_so_far": "new"}
    )
    distances = (
        join_lookup(cumulative, sample_sizes, keys, costly=True)
        .groupBy(*keys, "n_previous", "n_current")
        .agg(expr(f"max({cdf_diff}) AS distance"))
    )
    indexed_names = posexplode(lit(list(columns))).alias("position", "column_name")
    return (
        stack.pairs.select("snapshot_id", *SNAPSHOT_KEY, indexed_names)
        .join(distances, keys, "left")
        .fillna(0, ["n_previous", "n_current"])
        .drop(*keys)
    )


def cross_state_segments(stack: SnapshotStack) -> DataFrame:
    """Return the TMC codes that appear in more than one state's latest snapshot for a year."""
    compare_columns = ["road", "direction", "miles", "aadt"]
    values = struct(*compare_columns)
    return (
        stack.latest_segments(compare_columns)
        .groupBy("data_year", "tmc")
        .agg(
            sort_array(collect_list("state")).alias(
                "states"
            ),  # at most 676, no duplicates
            (F.min(values) == F.max(values)).alias("is_consistent"),
            F.min(finite_or_null("miles")).alias("min_miles"),
            F.max(finite_or_null("miles")).alias("max_miles"),
        )
        .filter("size(states) > 1")
    )


def compute_reading_coverage(stack: SnapshotStack, readings: DataFrame) -> DataFrame:
    """Count segments with readings and readings with no matching segment, per state and year."""
    reading_counts = (
        readings.dropna(subset=["tmc", "state", "measured_at"])
        .groupBy("tmc", "state", year("measured_at").alias("data_year"))
        .agg(count("*").alias("n_rows"))
    )
    segments = stack.latest_segments(["miles"]).withColumn("is_segment", lit(True))
    is_observed = expr("is_segment AND n_rows > 0")
    is_unknown = expr("is_segment IS NULL AND n_rows > 0")
    return (
        segments.join(reading_counts, ["tmc", *STATE_YEAR], "full")
        .unionByName(stack.latest.select(*STATE_YEAR), allowMissingColumns=True)
        .groupBy(*STATE_YEAR)
        .agg(
            count("is_segment").alias("n_segments"),
            count_if(is_observed).alias("n_observed"),
            total(when(is_observed, finite_or_null("miles"))).alias("observed_miles"),
            count_if(is_unknown).alias("n_unknown_codes"),
            total(when(is_unknown, col("n_rows"))).alias("n_orphan_rows"),
        )
    )
