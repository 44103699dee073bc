"""Average probe readings over time intervals and enrich them with segment attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    struct,
    when,
    year,
)

from milepost.functions.values import finite_or_null
from milepost.model import STATE_YEAR
from milepost.operators.joins import join_lookup
from milepost.operators.stack import SnapshotStack

READING_KEY = ["state", "tmc", "measured_at"]
_PERIOD_KEY = [*STATE_YEAR, "period"]
_HOURS_PER_YEAR = 366 * 24


def average_readings(readings: DataFrame, interval_minutes: Sequence[int]) -> DataFrame:
    """Average each segment's readings for each interval length, which must divide an hour.

    Readings are deduplicated on ``READING_KEY``, keeping the latest received. Deduplication takes
    one shuffle, and a second one, by segment and hour, is shared by all interval lengths.
    """
    if not interval_minutes or any(
        length < 1 or 60 % length for length in interval_minutes
    ):
        raise ValueError("Give one or more interval lengths that divide 60 minutes")
    latest_record = F.max(struct("received_at", "speed", "travel_time_seconds")).alias(
        "newest"
    )
    hour = "cast(date(measured_at) AS timestamp_ntz) + make_dt_interval(0, hour(measured_at))"
    offset = "make_dt_interval(0, 0, minute(measured_at) - minute(measured_at) % interval_minutes)"

    def average_positive(name: str) -> Column:
        value = finite_or_null(f"newest.{name}")
        return avg(when(value > 0, value)).alias(f"avg_{name}")

    return (
        readings.groupBy(*READING_KEY)
        .agg(latest_record)
        .withColumn("hour", expr(hour))
        .repartition("state", "tmc", "hour")
        .withColumn("interval_minutes", explode(lit(sorted(set(interval_minutes)))))
        .groupBy(
            "interval_minutes",
            "state",
            "tmc",
            "hour",
            expr(offset).alias("interval_start"),
        )
        .agg(
            count("*").alias("n_readings"),
            average_positive("travel_time_seconds"),
            average_positive("speed"),
        )
        .withColumn("interval_start", expr("hour + interval_start"))
        .drop("hour")
    )


def enrich_readings(
    readings: DataFrame, downloads: SnapshotStack, columns: Sequence[str]
) -> DataFrame:
    """Add the download in effect at each reading's time, a ``status``, and the segment's columns.

    The status is NO_SNAPSHOT, UNKNOWN_CODE or MATCHED. No rows are dropped or duplicated.
    """
    # A download made after its data year ended was never in effect during that year.
    eligible_snapshots = downloads.snapshots.filter("year(stamp_time) <= data_year")
    with_snapshot = _with_current_snapshot(
        readings.withColumn("data_year", year("measured_at")), eligible_snapshots
    )
    segments = downloads.segments_of(eligible_snapshots, columns).withColumn(
        "is_known", lit(True)
    )
    status = """CASE WHEN snapshot_id IS NULL THEN 'NO_SNAPSHOT'
                     WHEN is_known THEN 'MATCHED' ELSE 'UNKNOWN_CODE' END"""
    return join_lookup(
        with_snapshot, segments, ["snapshot_id", "tmc"], "left"
    ).selectExpr(*readings.columns, "table_name", f"{status} AS status", *columns)


def _with_current_snapshot(readings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join readings to snapshots without sorting them or comparing each with a whole chain.

    Each chain's year is bucketed into as many periods as it has snapshots. A reading joins to its
    period, which lists the snapshots created during it and the latest one created before it.
    """
    chains = snapshots.groupBy(*STATE_YEAR).agg(
        least(count("*"), lit(_HOURS_PER_YEAR)).alias("n_periods")
    )
    is_in_data_year = year("stamp_time") == col("data_year")
    version = struct("stamp_time", "snapshot_id", "table_name")
    versions_by_period = (
        join_lookup(snapshots, chains, STATE_YEAR)
        .withColumn(
            "period", when(is_in_data_year, _period_index("stamp_time")).otherwise(-1)
        )
        .groupBy(*_PERIOD_KEY)
        .agg(
            collect_list(when(is_in_data_year, version)).alias("made"),
            F.max(version).alias("newest"),
        )
    )
    previous_version = """max(newest) OVER (PARTITION BY state, data_year ORDER BY period
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    periods = (
        chains.withColumn("period", expr("explode(sequence(-1, n_periods - 1))"))
        .join(versions_by_period, _PERIOD_KEY, "left")
        .selectExpr(
            *_PERIOD_KEY,
            f"array_append(coalesce(made, array()), {previous_version}) AS versions",
        )
    )
    bucketed = join_lookup(readings, chains, STATE_YEAR, "left")
    bucketed = bucketed.withColumn("period", _period_index("measured_at"))
    current_version = (
        "array_max(filter(versions, version -> version.stamp_time <= measured_at))"
    )
    return (
        join_lookup(bucketed, periods, _PERIOD_KEY, "left")
        .withColumn("current", expr(current_version))
        .select(*readings.columns, "current.snapshot_id", "current.table_name")
    )


def _period_index(timestamp_column: str) -> Column:
    hour_of_year = (
        f"(dayofyear({timestamp_column}) - 1) * 24 + hour({timestamp_column})"
    )
    return expr(f"({hour_of_year}) * n_periods DIV {_HOURS_PER_YEAR}")
