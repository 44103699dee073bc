"""Approximate statistics and model-based estimates for cases that do not need exact results."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import sketches
from milepost.operators.anomalies import score_anomalies
from milepost.operators.change_forecast import forecast_changes
from milepost.operators.topics import suggest_topics
from milepost.operators.traffic_volumes import impute_volumes
from milepost.sources.catalog import Catalog
from milepost.sources.lake import Lake

__all__ = [
    "approx_column_quantiles",
    "approx_distinct_rollup",
    "approx_frequent_values",
    "approx_snapshot_similarity",
    "forecast_view_changes",
    "impute_traffic_volume",
    "snapshot_anomaly_scores",
    "suggest_source_categories",
]


def approx_distinct_rollup(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("tmc", "road", "cross_street"),
) -> DataFrame:
    """Estimate distinct counts in the downloads by state and year, by state, and overall."""
    return sketches.distinct_rollup(Lake(spark, data_dir).downloads(), columns)


def approx_column_quantiles(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("miles", "aadt", "truck_aadt"),
    percents: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate the quantiles of segment length and traffic volume for every download."""
    return sketches.compute_column_quantiles(
        Lake(spark, data_dir).downloads(), columns, percents
    )


def approx_snapshot_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap of every pair of downloads per state and year, consecutive or not."""
    return sketches.estimate_snapshot_similarity(Lake(spark, data_dir).downloads())


def approx_frequent_values(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("road", "county", "cross_street", "direction"),
    min_share: float = 0.015,
) -> DataFrame:
    """Find frequent values in text columns for each state, to detect placeholders and skew."""
    return sketches.find_frequent_values(
        Lake(spark, data_dir).downloads(), columns, min_share
    )


def suggest_source_categories(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Suggest a topic for every dataset from its description, to fill in or review categories."""
    catalog = Catalog.existing(spark, data_dir, catalog_dir)
    return suggest_topics(catalog.sources)


def forecast_view_changes(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    cutoff: datetime.date = datetime.date(2025, 1, 1),
) -> DataFrame:
    """Predict whether each version on or after ``cutoff`` changed, based on earlier versions."""
    catalog = Catalog.existing(spark, data_dir, catalog_dir)
    return forecast_changes(catalog.views, cutoff)


def impute_traffic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing traffic volumes in the latest downloads from similar segments."""
    return impute_volumes(Lake(spark, data_dir).downloads())


def snapshot_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank downloads by how anomalous their changes are compared with a typical new version.

    Each row includes the change metrics used for its score and identifies the most anomalous one.
    """
    return score_anomalies(Lake(spark, data_dir).downloads(with_columns=True))
