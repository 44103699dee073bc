"""Individual load and metadata generation steps, exposed for debugging larger jobs.

All steps are read-only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from milepost.functions.column_types import simple_type
from milepost.model import (
    DESCRIPTORS_TABLE,
    GEOGRAPHY_TABLE,
    GEOJSON_SCHEMAS_TABLE,
    LISTING_TABLE,
    SNAPSHOT_KEY,
    TABLE_KEY,
)
from milepost.operators import chains, describe, geography
from milepost.operators.execution import count_row_occurrences
from milepost.operators.joins import join_lookup
from milepost.sources.catalog import Catalog
from milepost.sources.lake import Lake

__all__ = [
    "attach_geography",
    "column_inventory",
    "comparable_rows",
    "discover_snapshots",
    "link_versions",
    "map_json_types",
    "match_geometry_schemas",
    "number_versions",
    "resolve_source_ids",
]


def discover_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed table is a snapshot and, if not, why loads skip it."""
    return chains.classify_tables(Lake(spark, data_dir).read(LISTING_TABLE))


def link_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each snapshot with its predecessor and the days between their version timestamps.

    ``arrived_late`` flags a predecessor that arrived after the snapshot. Any label assigned
    between the two arrivals was computed against a different table.
    """
    lake = Lake(spark, data_dir)
    listing_df = lake.read(LISTING_TABLE)
    snapshots_df = lake.snapshots().join(
        listing_df.toDF(*SNAPSHOT_KEY, "listed_at"), SNAPSHOT_KEY
    )
    previous_df = snapshots_df.selectExpr(
        "state",
        "table_name AS prev_table_name",
        "struct(stamp_time, listed_at) AS previous",
    )
    return snapshots_df.join(previous_df, ["state", "prev_table_name"]).selectExpr(
        *SNAPSHOT_KEY,
        "prev_table_name",
        "datediff(date(stamp_time), date(previous.stamp_time)) AS days_apart",
        "previous.listed_at > listed_at AS arrived_late",
    )


def number_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's view version number, snapshot count and timestamp range."""
    snapshots_df = Lake(spark, data_dir).snapshots()
    return snapshots_df.groupBy(*chains.CHAIN_KEY, "year_version").agg(
        count("*").alias("n_snapshots"),
        F.min("stamp").alias("first_stamp"),
        F.max("stamp").alias("latest_stamp"),
    )


def comparable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change detection input: each download's distinct rows with their counts."""
    stack = Lake(spark, data_dir).downloads()
    content_df = stack.rows_of(stack.snapshots).select("snapshot_id", *stack.content)
    return stack.with_snapshot(count_row_occurrences(content_df))


def attach_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geography code assigned to each state's views, with its snapshot count."""
    lake = Lake(spark, data_dir)
    snapshots_df = chains.discover_snapshots(lake.read(LISTING_TABLE))
    state_counts_df = snapshots_df.groupBy("state").agg(count("*").alias("n_snapshots"))
    return geography.attach_geography(state_counts_df, lake.read(GEOGRAPHY_TABLE))


def resolve_source_ids(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Look up the source id for each descriptor; null if the dataset is not registered."""
    catalog = Catalog.existing(spark, data_dir, catalog_dir)
    descriptors_df = (
        catalog.lake.read(DESCRIPTORS_TABLE).select("descriptor_id", "name").distinct()
    )
    ids_df = catalog.sources.selectExpr("name", "id AS source_id")
    return join_lookup(descriptors_df, ids_df, ["name"], "left").select(
        *descriptors_df.columns, "source_id"
    )


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns used to generate metadata, flagging whether their table is listed."""
    lake = Lake(spark, data_dir)
    listed_df = lake.read(LISTING_TABLE).selectExpr(*TABLE_KEY, "true AS is_listed")
    return (
        lake.live_columns()
        .join(listed_df, TABLE_KEY, "left")
        .fillna({"is_listed": False})
    )


def map_json_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON type mapping and column count for each raw column type in the lake."""
    lake = Lake(spark, data_dir)
    mapped_types_df = describe.map_json_types(
        _spellings(lake), lake.read(GEOJSON_SCHEMAS_TABLE)
    )
    return mapped_types_df.withColumn("simple_type", simple_type(col("column_type")))


def match_geometry_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each raw spatial column type to a GeoJSON schema; null if there is no match."""
    lake = Lake(spark, data_dir)
    spatial_df = _spellings(lake).filter(describe.is_spatial())
    return describe.match_geometry_schemas(
        spatial_df, lake.read(GEOJSON_SCHEMAS_TABLE)
    ).drop("json_schema")


def _spellings(lake: Lake) -> DataFrame:
    return lake.live_columns().groupBy("column_type").agg(count("*").alias("n_columns"))
