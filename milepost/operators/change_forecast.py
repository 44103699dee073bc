"""Forecast whether a source's next version will contain a change.

The forecast is the source's historical change rate, smoothed towards the global rate (a
beta-binomial model). The global rate and its prior weight are fitted on views before a cutoff.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    map_from_arrays,
    to_date,
    try_element_at,
)

from milepost.functions.json_text import recorded_label
from milepost.model import CHANGE_LABELS, UNCHANGED
from milepost.operators.execution import materialize
from milepost.operators.joins import join_lookup
from milepost.operators.ordering import BLOCK_COLUMN, add_running_sums

# Candidate prior weights for the global rate, as pseudo-counts of views.
_PRIOR_WEIGHTS = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 32.0)
_SOURCE_TIME_KEY = ["source_id", "last_updated"]


def forecast_changes(views: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Predict change probabilities for labelled views from ``cutoff`` on, using only prior data."""
    examples = materialize(
        views.select("id", *_SOURCE_TIME_KEY, _is_changed().alias("is_changed"))
    ).dropna()
    history = materialize(_with_history(examples))
    is_training = col("last_updated") < lit(cutoff).cast("timestamp_ntz")
    probability = _fit_forecast(history.filter(is_training)).alias("probability")
    forecasts = history.filter(~is_training).select(*_SOURCE_TIME_KEY, probability)
    return join_lookup(examples, forecasts, _SOURCE_TIME_KEY).selectExpr(
        "id AS view_id", "source_id", "is_changed", "probability"
    )


def _is_changed() -> Column:
    """Return whether the recorded label is a change, or null for initial or unlabelled views."""
    outcomes = {**dict.fromkeys(CHANGE_LABELS, True), UNCHANGED: False}
    outcome_map = map_from_arrays(lit(list(outcomes)), lit(list(outcomes.values())))
    return try_element_at(outcome_map, recorded_label(col("statistics")))


def _with_history(examples: DataFrame) -> DataFrame:
    """Count each source's views and changes at each timestamp and strictly before it."""
    counts = examples.groupBy(*_SOURCE_TIME_KEY).agg(
        count("*").alias("n_views"), count_if("is_changed").alias("n_changes")
    )
    counts_with_day = counts.withColumn(BLOCK_COLUMN, to_date("last_updated"))
    sum_columns = {"views_so_far": "n_views", "changes_so_far": "n_changes"}
    return add_running_sums(
        counts_with_day, ["source_id"], ["last_updated"], sum_columns
    ).selectExpr(
        *counts.columns,
        "views_so_far - n_views AS views_before",
        "changes_so_far - n_changes AS changes_before",
    )


def _fit_forecast(training_data: DataFrame) -> Column:
    """Return the forecast expression that minimizes squared error on the training data."""
    n_views, n_changes = training_data.agg(F.sum("n_views"), F.sum("n_changes")).first()
    global_rate = ((n_changes or 0) + 1) / ((n_views or 0) + 2)
    candidate_exprs = [
        f"(changes_before + {weight * global_rate}D) / (views_before + {weight}D)"
        for weight in _PRIOR_WEIGHTS
    ]
    squared_error_exprs = (
        f"coalesce(sum(n_changes * pow(1 - {p}, 2) + (n_views - n_changes) * pow({p}, 2)), 0)"
        for p in candidate_exprs
    )
    errors = list(training_data.selectExpr(*squared_error_exprs).first())
    return expr(candidate_exprs[errors.index(min(errors))])
