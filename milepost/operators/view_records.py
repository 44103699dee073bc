"""Build catalog view records for data in the lake, and run pre-load validation checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    date_format,
    explode,
    expr,
    format_string,
    isnull,
    last_day,
    lit,
    struct,
    to_date,
    to_json,
    trunc,
    when,
)

from milepost.functions.names import qualified_name, parse_view_target
from milepost.model import (
    LABEL_MEMBER,
    SNAPSHOT_KEY,
    STATE_YEAR,
    TABLE_KEY,
    DatasetFamily,
)
from milepost.operators.geography import attach_geography, get_state_codes
from milepost.operators.shapes import validate_geojson

LAYER_COUNTS = ["n_shapes", "n_valid", "n_codes"]
MONTH_COUNTS = ["n_rows", "n_codes", "n_readings", "n_days"]


def resolve_source_ids(sources: DataFrame, names: list[str]) -> dict[str, int]:
    """Map source names to IDs, omitting unknown names. Names are unique in the catalog."""
    return dict(sources.filter(col("name").isin(names)).select("name", "id").collect())


def build_view_records(
    snapshots: DataFrame,
    family: DatasetFamily,
    source_id: int | None,
    geography: DataFrame,
) -> DataFrame:
    """Build a view record, without an ID, for each snapshot labelled by ``classify_versions``."""
    return attach_geography(snapshots, geography).select(
        lit(source_id).cast("bigint").alias("source_id"),
        lit("TABULAR").alias("data_type"),
        lit("YEAR").alias("interval_version"),
        "geography_version",
        col("year_version").cast("string").alias("version"),
        lit(family.url).cast("string").alias("source_url"),
        lit(family.publisher).alias("publisher"),
        qualified_name("state", "table_name").alias("data_table"),
        lit(family.url).cast("string").alias("download_url"),
        *_year_date_range(),
        col("stamp_time").alias("last_updated"),
        to_json(struct(col("label").alias(LABEL_MEMBER))).alias("statistics"),
    )


def find_uncatalogued_snapshots(
    snapshots: DataFrame, views: DataFrame, source_id: int | None
) -> DataFrame:
    """Return snapshots not referenced by any of the source's views, ignoring identifier quoting."""
    source_views = views.filter(col("source_id") == source_id)
    targets = (
        source_views.withColumns(parse_view_target("data_table"))
        .select(*TABLE_KEY)
        .distinct()
    )
    return snapshots.join(targets.toDF(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_anti")


def find_load_blockers(
    snapshots: DataFrame, geography: DataFrame, source_id: int | None
) -> DataFrame:
    """Return one row per snapshot and problem that prevents building a complete view record."""
    checks = {
        "NO_SOURCE": lit(source_id is None),
        "NO_STATE_CODE": isnull("geography_version"),
        "BAD_STAMP": isnull("stamp_time"),
    }
    return attach_geography(snapshots, geography).select(
        "family", *SNAPSHOT_KEY, _explode_failed_checks(checks)
    )


def find_load_problems(
    snapshots: DataFrame, columns: DataFrame, geography: DataFrame
) -> DataFrame:
    """Return one row per snapshot and problem that would block a load or make it unreliable."""
    tables = columns.selectExpr(
        "table_schema AS state", "table_name", "true AS has_columns"
    )
    checks = {
        "NO_STATE_CODE": isnull("geography_version"),
        "SEVERAL_STATE_CODES": col("has_several_codes"),
        "BAD_STAMP": isnull("stamp_time"),
        "NO_COLUMNS": isnull("has_columns"),
    }
    return (
        attach_geography(snapshots, geography)
        .join(tables.distinct(), SNAPSHOT_KEY, "left")
        .select(
            "family", *SNAPSHOT_KEY, _explode_failed_checks(checks), "geography_version"
        )
    )


def compute_layer_counts(shapes: DataFrame, geography: DataFrame) -> DataFrame:
    """Compute ``LAYER_COUNTS`` per state and year, with a ``rejection`` if no view can be built."""
    tmc_counts = (
        validate_geojson(shapes)
        .groupBy(*STATE_YEAR, "tmc")
        .agg(count("*").alias("n_shapes"), count_if("is_valid").alias("n_valid"))
    )
    layers = tmc_counts.groupBy(*STATE_YEAR).agg(
        F.sum("n_shapes").alias("n_shapes"),
        F.sum("n_valid").alias("n_valid"),
        expr("count_if(n_valid > 0 AND tmc IS NOT NULL) AS n_codes"),
    )
    return validate_layers(layers, geography)


def validate_layers(layers: DataFrame, geography: DataFrame) -> DataFrame:
    """Add the state code to each state-year row, and a ``rejection`` if no view can be built."""
    rejection = """CASE WHEN geography_version IS NULL THEN 'NO_STATE_CODE'
                        WHEN (data_year BETWEEN 1 AND 9999) IS NOT TRUE THEN 'BAD_YEAR' END"""
    with_state_codes = layers.join(get_state_codes(geography), "state", "left")
    return with_state_codes.withColumn("rejection", expr(rejection))


def build_layer_view_records(layers: DataFrame, source_id: int | None) -> DataFrame:
    """Add view record columns to map layers, which are keyed by ``state`` and ``data_year``."""
    return layers.select(
        "*",
        lit(source_id).cast("bigint").alias("source_id"),
        lit("SPATIAL").alias("data_type"),
        lit("YEAR").alias("interval_version"),
        qualified_name("state", format_string("shapes_%04d", "data_year")).alias(
            "data_table"
        ),
        *_year_date_range(),
    )


def compute_month_counts(readings: DataFrame, geography: DataFrame) -> DataFrame:
    """Compute ``MONTH_COUNTS`` per state and month, with a ``rejection`` if no view can be built.

    Three distinct counts would make Spark triple every row. Aggregating in stages gives the same
    results, with the days of each month tracked in a bitmask.
    """
    deduped = readings.groupBy("state", "tmc", "measured_at").agg(
        count("*").alias("n_rows"), F.max("received_at").alias("last_updated")
    )
    month = trunc(to_date("measured_at"), "month").alias("month")
    tmc_counts = deduped.groupBy("state", month, "tmc").agg(
        F.sum("n_rows").alias("n_rows"),
        count("tmc").alias("n_readings"),
        expr("bit_or(shiftleft(1L, day(measured_at))) AS days"),
        F.max("last_updated").alias("last_updated"),
    )
    months = tmc_counts.groupBy("state", "month").agg(
        F.sum("n_rows").alias("n_rows"),
        count("tmc").alias("n_codes"),
        F.sum("n_readings").alias("n_readings"),
        expr("bigint(bit_count(bit_or(days))) AS n_days"),
        F.max("last_updated").alias("last_updated"),
    )
    rejection = """CASE WHEN geography_version IS NULL THEN 'NO_STATE_CODE'
                        WHEN month IS NULL THEN 'NO_TIME' END"""
    with_state_codes = months.join(get_state_codes(geography), "state", "left")
    return with_state_codes.withColumn("rejection", expr(rejection))


def build_month_view_records(months: DataFrame, source_id: int | None) -> DataFrame:
    """Add view record columns to the accepted rows from ``compute_month_counts``."""
    table_name = concat(lit("travel_times_"), date_format("month", "yyyy_MM"))
    return months.select(
        "*",
        lit(source_id).cast("bigint").alias("source_id"),
        lit("TABULAR").alias("data_type"),
        date_format("month", "yyyy-MM").alias("interval_version"),
        qualified_name("state", table_name).alias("data_table"),
        col("month").alias("start_date"),
        last_day("month").alias("end_date"),
    )


def _year_date_range() -> list[Column]:
    return [
        expr("make_date(data_year, 1, 1) AS start_date"),
        expr("make_date(data_year, 12, 31) AS end_date"),
    ]


def _explode_failed_checks(checks: Mapping[str, Column]) -> Column:
    failures = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    return explode(failures).alias("problem")
