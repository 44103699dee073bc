"""Rank snapshots by how anomalous their change from the previous snapshot is.

Each change metric's median and typical deviation are estimated from all snapshot pairs. The anomaly
score sums, on a log scale, each metric's distance from its median in units of that deviation.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    struct,
    when,
)

from milepost.functions.values import finite_or_null
from milepost.model import SNAPSHOT_KEY
from milepost.operators.execution import materialize
from milepost.operators.ordering import add_row_numbers
from milepost.operators.row_changes import count_changes
from milepost.operators.stack import SnapshotStack

# Shift metrics are signed and additive along a snapshot chain; share metrics give only magnitude.
SHIFT_METRICS = ["size_shift", "null_shift", "miles_shift", "volume_shift"]
SHARE_METRICS = ["removed_share", "added_share", "column_turnover"]
# Floor on the typical deviation, so tiny changes are not anomalous even in a very stable dataset.
_MIN_BASELINE_CHANGE = 0.01


def score_anomalies(stack: SnapshotStack) -> DataFrame:
    """Return each snapshot pair's metrics, ``score``, ``suspicion_rank`` and most anomalous metric.

    A valid snapshot that follows a faulty one shows an equally large change. It is flagged
    ``is_recovery`` if its shifts mostly cancel the previous ones, and is then scored only on the
    residual shifts.
    """
    changes = materialize(_compute_change_metrics(stack))
    metrics = SHIFT_METRICS + SHARE_METRICS
    deciles = changes.select(
        *(percentile_approx(m, [0.1, 0.5, 0.9]).alias(m) for m in metrics)
    )
    baseline = deciles.first()

    def score_metric(metric: str, value: Column) -> Column:
        p10, median, p90 = baseline[metric] or (0.0, 0.0, 0.0)
        scale = max(p90 - median, median - p10, _MIN_BASELINE_CHANGE)
        return log1p(F.abs(value - median) / scale)

    metric_scores = {metric: score_metric(metric, col(metric)) for metric in metrics}
    shift_score = reduce(add, (metric_scores[metric] for metric in SHIFT_METRICS))
    residual = reduce(
        add, (score_metric(m, col(m) + col(f"before.{m}")) for m in SHIFT_METRICS)
    )
    is_recovery = coalesce((shift_score > 1) & (residual < shift_score / 2), lit(False))
    score = when(is_recovery, residual).otherwise(reduce(add, metric_scores.values()))
    causes = (
        struct(s.alias("size"), lit(m).alias("name")) for m, s in metric_scores.items()
    )

    prev_shifts = changes.select(
        expr("snapshot_id + 1 AS snapshot_id"), struct(*SHIFT_METRICS).alias("before")
    )
    scored = changes.join(prev_shifts, "snapshot_id", "left").select(
        *SNAPSHOT_KEY,
        "prev_table_name",
        score.alias("score"),
        when(score > 0, greatest(*causes)["name"]).alias("main_cause"),
        is_recovery.alias("is_recovery"),
        *metrics,
    )
    return add_row_numbers(scored, [desc("score"), *SNAPSHOT_KEY], "suspicion_rank")


def _compute_change_metrics(stack: SnapshotStack) -> DataFrame:
    """Compute dimensionless change metrics per snapshot pair. All are 0 if nothing changed."""
    n_nulls = " + ".join(f"int({name} IS NULL)" for name in stack.content)
    profile = struct(
        count("*").alias("n_rows"),
        expr(f"avg({n_nulls}) / {len(stack.content)} AS null_share"),
        avg(log(finite_or_null("miles"))).alias("log_miles"),
        avg(log("aadt")).alias("log_aadt"),
    )
    rows = stack.rows_of(stack.snapshots)
    new_profiles = materialize(rows.groupBy("snapshot_id").agg(profile.alias("new")))
    old_profiles = new_profiles.selectExpr(
        "snapshot_id + 1 AS snapshot_id", "new AS old"
    )
    n_old = "coalesce(old.n_rows, 0)"
    n_new = "coalesce(new.n_rows, 0)"
    column_jaccard = """try_divide(
        size(array_intersect(columns, prev_columns)), size(array_union(columns, prev_columns)))"""

    def build_shift_expr(stat: str) -> str:
        """Build SQL for a statistic's change, rounded to 9 decimals to hide summation-order noise."""
        return f"coalesce(double(CAST(new.{stat} - old.{stat} AS decimal(18, 9))), 0)"

    return (
        count_changes(stack, stack.pairs)
        .join(new_profiles, "snapshot_id", "left")
        .join(old_profiles, "snapshot_id", "left")
        .selectExpr(
            "snapshot_id",
            *SNAPSHOT_KEY,
            "prev_table_name",
            f"ln(({n_new} + 1) / ({n_old} + 1)) AS size_shift",
            f"{build_shift_expr('null_share')} AS null_shift",
            f"{build_shift_expr('log_miles')} AS miles_shift",
            f"{build_shift_expr('log_aadt')} AS volume_shift",
            f"n_removed / greatest({n_old}, 1) AS removed_share",
            f"n_added / greatest({n_new}, 1) AS added_share",
            f"coalesce(1 - {column_jaccard}, 0) AS column_turnover",
        )
    )
