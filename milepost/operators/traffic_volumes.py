"""Impute a segment's traffic volume from similar segments.

The estimate is a hierarchical mean of log volumes, with each group's mean shrunk towards its
parent's. A TMC code's own volumes, across all states and years, are excluded from its estimate
(leave-one-out), so the error on known volumes is a fair estimate of the error on missing ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, struct

from milepost.functions.values import total
from milepost.operators.execution import materialize, materialize_with_metrics
from milepost.operators.joins import join_lookup
from milepost.operators.stack import SnapshotStack

# Ordered coarse to fine: level 0 covers all segments, and each level adds one grouping column.
_GROUPING_COLUMNS = ["f_system", "lanes", "state", "road"]
# Weight of the parent group's mean, as a pseudo-count of segments.
_PRIOR_WEIGHT = 2
# Fixed-point scale: log volumes are summed as integers so leave-one-out subtraction is exact.
_LOG_UNITS = 10_000


def impute_volumes(stack: SnapshotStack) -> DataFrame:
    """Return the latest segments with ``predicted`` and ``filled`` (known or imputed) volumes."""
    segments = materialize(
        stack.latest_segments(["road", "f_system", "lanes", "aadt"])
        .withColumn("aadt", expr("IF(aadt > 0, aadt, NULL)"))
        .withColumn("log_volume", expr(f"bigint({_LOG_UNITS} * ln(aadt))"))
    )
    mean, weight = "0D", 0
    for level in range(len(_GROUPING_COLUMNS) + 1):
        tmc_window = (
            f"OVER (PARTITION BY {', '.join(['tmc', *_GROUPING_COLUMNS[:level]])})"
        )
        others_total = f"total_{level} - coalesce(sum(log_volume) {tmc_window}, 0)"
        n_others = f"n_{level} - count(log_volume) {tmc_window}"
        mean = (
            f"try_divide({weight} * {mean} + ({others_total}), {n_others} + {weight})"
        )
        weight = _PRIOR_WEIGHT
    return (
        join_lookup(
            _with_group_key(segments, len(_GROUPING_COLUMNS)),
            _compute_group_sums(segments),
            ["group"],
        )
        .repartition(
            "tmc"
        )  # One row per state and year for each TMC; one shuffle for all windows
        .withColumn("predicted", expr(f"exp({mean} / {_LOG_UNITS})"))
        .selectExpr(
            "state",
            "data_year",
            "tmc",
            "aadt",
            "aadt IS NULL AS is_imputed",
            "predicted",
            "coalesce(aadt, predicted) AS filled",
        )
    )


def _compute_group_sums(segments: DataFrame) -> DataFrame:
    """Return each leaf group with the sums for all its levels, so segments are joined only once."""
    leaf_level = len(_GROUPING_COLUMNS)
    leaf_groups, overall = materialize_with_metrics(
        segments.groupBy(*_GROUPING_COLUMNS).agg(
            total("log_volume").alias("total"), count("log_volume").alias("n")
        ),
        total=total("total"),
        n=total("n"),
    )
    model = leaf_groups.withColumns(
        {"total_0": lit(overall["total"]), "n_0": lit(overall["n"])}
    )
    for level in range(1, leaf_level):
        sums = _with_group_key(leaf_groups, level).groupBy("group").sum("total", "n")
        level_sums = sums.toDF("group", f"total_{level}", f"n_{level}")
        model = join_lookup(_with_group_key(model, level), level_sums, ["group"])
    renames = {"total": f"total_{leaf_level}", "n": f"n_{leaf_level}"}
    return (
        _with_group_key(model, leaf_level)
        .withColumnsRenamed(renames)
        .drop(*_GROUPING_COLUMNS)
    )


def _with_group_key(df: DataFrame, level: int) -> DataFrame:
    """Set ``group`` to the join key for ``level``. Using a struct makes the join null-safe."""
    return df.withColumn("group", struct(*_GROUPING_COLUMNS[:level]))
