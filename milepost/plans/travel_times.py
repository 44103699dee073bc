"""Publish aggregated and enriched probe readings for analytics."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milepost.model import READINGS_TABLE
from milepost.operators import readings
from milepost.operators.cached_metadata import COPIED_COLUMNS
from milepost.sources.lake import Lake
from milepost.sources.store import TableStore

__all__ = ["aggregate_travel_times", "enrich_travel_times"]

AVERAGES = "travel_time_averages"
INCOMPLETE_READINGS = "incomplete_readings"
ENRICHED_READINGS = "enriched_readings"

log = logging.getLogger(__name__)


def aggregate_travel_times(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval_minutes: Sequence[int] = (5, 15, 60),
) -> DataFrame:
    """Publish each segment's mean travel time and speed at several time granularities.

    Readings are deduplicated, keeping the most recently received values. Only finite, positive
    values are averaged. Rows missing a state, code or time go to ``incomplete_readings``.
    The table is partitioned by ``interval_minutes``, so filtering on it prunes partitions.
    """
    readings_df = Lake(spark, data_dir).read(READINGS_TABLE)
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in readings.READING_KEY)
    averages_df = readings.average_readings(
        readings_df.filter(is_complete), interval_minutes
    )
    with TableStore(spark, output_dir).commit() as change:
        change.replace(INCOMPLETE_READINGS, readings_df.filter(f"NOT ({is_complete})"))
        stored_df = change.replace(
            AVERAGES, averages_df, partition_by=["interval_minutes"]
        )
    if n_rejected := change.n_written[INCOMPLETE_READINGS]:
        log.warning(
            "%d readings are incomplete; see %s", n_rejected, INCOMPLETE_READINGS
        )
    return stored_df


def enrich_travel_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich readings with segment attributes as of measurement time, and publish the result.

    Attributes come from the latest download for the state and year at that time. Readings with
    no matching download or segment code are retained and flagged in ``status``.
    """
    lake = Lake(spark, data_dir)
    enriched_df = readings.enrich_readings(
        lake.read(READINGS_TABLE), lake.downloads(), COPIED_COLUMNS
    )
    return TableStore(spark, output_dir).publish(ENRICHED_READINGS, enriched_df)
