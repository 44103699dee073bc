"""Streaming ingestion of road data: shapes, segment records and probe readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    struct,
    when,
)
from pyspark.sql.types import StructType

from milepost.functions.names import is_state
from milepost.functions.values import finite_or_null
from milepost.model import (
    IDENTIFICATION,
    READINGS_TABLE,
    SHAPES,
    STATE_YEAR,
    TABLE_KEY,
    TABLE_SCHEMAS,
)
from milepost.operators.execution import materialize, repartition_small_scan
from milepost.operators.joins import join_lookup
from milepost.operators.shapes import validate_geojson
from milepost.sources.lake import Lake
from milepost.sources.store import Change, TableStore
from milepost.streaming.runner import (
    DEFAULT_BATCHES,
    KeyedTable,
    compact_if_needed,
    read_stream,
    run_available_batches,
)

__all__ = [
    "stream_geojson_quarantine",
    "stream_latest_segments",
    "stream_travel_time_statistics",
]

ACCEPTED_SHAPES = "accepted_shapes"
QUARANTINED_SHAPES = "quarantined_shapes"
LATEST_SEGMENTS = "latest_segments"
RECEIVED_READINGS = "received_readings"
DAILY_STATISTICS = "daily_statistics"
LATENESS_THRESHOLD = "INTERVAL 24 HOURS"
_DAY_KEY = ["state", "measured_date"]
_MONTH_EXPR = "year(measured_date) * 100 + month(measured_date)"


def stream_geojson_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Route valid shapes to ``accepted_shapes`` and the rest to ``quarantined_shapes``.

    Both tables are written in the same commit, so every shape is in exactly one. Returns the
    shape counts by layer and declared type.
    """
    store = TableStore(spark, output_dir)

    def route_shapes(change: Change, shapes: DataFrame) -> None:
        validated = validate_geojson(repartition_small_scan(shapes)).persist()
        try:
            change.append(
                ACCEPTED_SHAPES, validated.filter("is_valid").select(*shapes.columns)
            )
            rejected = validated.filter("is_valid IS NOT TRUE").drop("is_valid")
            change.append(
                QUARANTINED_SHAPES, rejected.fillna({"reason": "there is no text"})
            )
        finally:
            validated.unpersist()

    shapes_stream = read_stream(Lake(spark, data_dir), SHAPES, store, n_batches)
    run_available_batches("geojson_quarantine", shapes_stream, store, route_shapes)

    accepted = store.read(ACCEPTED_SHAPES).drop("geojson")
    quarantined = store.read(QUARANTINED_SHAPES).selectExpr(
        *accepted.columns, "shape_id AS bad_id", "geojson IS NULL AS is_null"
    )
    return (
        accepted.unionByName(quarantined, allowMissingColumns=True)
        .groupBy(*STATE_YEAR, "geojson_type")
        .agg(
            count_if(isnull("bad_id")).alias("n_accepted"),
            count("bad_id").alias("n_quarantined"),
            count_if("is_null").alias("n_null"),
            F.min("bad_id").alias("first_bad_id"),
        )
    )


def stream_latest_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the most recently downloaded record per segment from an out-of-order stream.

    Ties are broken by table name and then by content, both ascending, so the result is independent
    of arrival order. The stored table uses the model's content columns, because Spark's state
    schema cannot evolve. Returns the main columns of that table.
    """
    store = TableStore(spark, output_dir)
    segment_key = ["state", "tmc"]
    segments = read_stream(Lake(spark, data_dir), IDENTIFICATION.name, store, n_batches)
    segments = segments.to(StructType.fromDDL(TABLE_SCHEMAS[IDENTIFICATION.name]))
    attributes = segments.drop(*TABLE_KEY, "tmc", "download_timestamp").columns
    age = expr("TIMESTAMP_NTZ '1970-01-01' - download_timestamp AS age")
    updates = (
        segments.filter(is_state(col("table_schema")))
        .dropna(subset=["tmc", "download_timestamp"])
        .groupBy("tmc", col("table_schema").alias("state"))
        .agg(
            F.min("download_timestamp").alias("first_seen"),
            F.min(struct(age, "download_timestamp", "table_name", *attributes)).alias(
                "winner"
            ),
        )
        .select(*segment_key, "first_seen", "winner.*")
        .drop("age")
    )
    latest_table = KeyedTable(store, LATEST_SEGMENTS, segment_key)
    run_available_batches("latest_segments", updates, store, latest_table.merge)
    return latest_table.read().select(
        *segment_key,
        "first_seen",
        "download_timestamp",
        "table_name",
        "road",
        "miles",
        "lanes",
        "aadt",
    )


def stream_travel_time_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain daily delivery statistics for readings, handling duplicate, revised and late rows.

    Any reading may be revised at any time, and there are too many for Spark's state store, so they
    are stored in a table partitioned by month. Each micro-batch reads only the affected partitions
    and recomputes only the affected days.
    """
    store = TableStore(spark, output_dir)
    statistics = KeyedTable(store, DAILY_STATISTICS, _DAY_KEY)
    if (
        store.has(RECEIVED_READINGS)
        and "month" not in store.read(RECEIVED_READINGS).columns
    ):
        with store.commit() as change:  # Backfill the month partition column on existing readings.
            stored = _deduplicate_readings(store.read(RECEIVED_READINGS))
            change.replace(RECEIVED_READINGS, stored, partition_by=["month"])

    def update_statistics(change: Change, batch_df: DataFrame) -> None:
        versions = batch_df.dropna(subset=["state", "tmc", "measured_at"]).selectExpr(
            "*",
            "date(measured_at) AS measured_date",
            "1L AS n_rows",
            "received_at AS first_received",
            "struct(received_at, speed) AS newest",
        )
        compact_if_needed(store, change, RECEIVED_READINGS, _deduplicate_readings)
        readings = _deduplicate_readings(versions)
        readings = change.append(RECEIVED_READINGS, readings, partition_by=["month"])
        if store.has(RECEIVED_READINGS):
            readings = _deduplicate_readings(
                _read_affected_days(store, readings).union(readings)
            )
        statistics.merge(change, _compute_daily_statistics(readings))

    readings_stream = read_stream(
        Lake(spark, data_dir), READINGS_TABLE, store, n_batches
    )
    run_available_batches(
        "travel_time_statistics", readings_stream, store, update_statistics
    )
    return statistics.read()


def _deduplicate_readings(versions: DataFrame) -> DataFrame:
    """Aggregate to one row per reading. The result can be re-aggregated with later rows."""
    readings = versions.groupBy("measured_date", "state", "tmc", "measured_at").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first_received").alias("first_received"),
        F.max("newest").alias("newest"),
    )
    return readings.withColumn("month", expr(_MONTH_EXPR))


def _read_affected_days(store: TableStore, new_readings: DataFrame) -> DataFrame:
    """Read the stored readings for each state and date present in ``new_readings``."""
    days = materialize(new_readings.select(*_DAY_KEY).distinct())
    months = [month for (month,) in days.selectExpr(_MONTH_EXPR).distinct().collect()]
    stored = store.read(RECEIVED_READINGS).filter(col("month").isin(months))
    return join_lookup(stored, days, _DAY_KEY, "left_semi").select(*stored.columns)


def _compute_daily_statistics(readings: DataFrame) -> DataFrame:
    speed = finite_or_null("newest.speed")
    return readings.groupBy(*_DAY_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_readings"),
        count_distinct("tmc").alias("n_codes"),
        expr(
            f"count_if(first_received > measured_at + {LATENESS_THRESHOLD}) AS n_late"
        ),
        avg(when(speed > 0, speed)).alias("avg_speed"),
    )
