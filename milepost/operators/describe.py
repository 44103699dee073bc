"""Generate JSON Schemas and simplified schemas from declared table columns.

Column metadata inputs must contain only live columns. No table data is read.
"""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    parse_json,
    struct,
    to_json,
)

from milepost.functions import column_types
from milepost.functions.geojson import GEOJSON_TYPES, build_geojson_schema
from milepost.functions.json_text import (
    KEEP_NULLS,
    format_json_member,
    format_json_object,
)
from milepost.model import TABLE_KEY
from milepost.operators.inventory import collect_required_columns, collect_sorted_list
from milepost.operators.joins import join_lookup

DRAFT_07 = "http://json-schema.org/draft-07/schema#"
_GEOJSON_SCHEMA_URL = "https://geojson.org/schema/{}.json"


def build_geojson_registry(spark: SparkSession) -> DataFrame:
    """Build a lookup table of ``geojson_type`` to ``json_schema`` for the ten GeoJSON types."""
    json_schemas = [
        json.dumps(
            {
                "$schema": DRAFT_07,
                "$id": _GEOJSON_SCHEMA_URL.format(type_name),
                **build_geojson_schema(type_name),
            }
        )
        for type_name in GEOJSON_TYPES
    ]
    return spark.createDataFrame(
        pa.table({"geojson_type": GEOJSON_TYPES, "json_schema": json_schemas})
    )


def match_geometry_schemas(columns: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the matching ``geojson_type`` and ``json_schema`` for each geometry column.

    The registry has one row per GeoJSON type, so it is small enough for Spark to auto-broadcast.
    """
    geometry_kind = column_types.geometry_kind(col("column_type"))
    return columns.join(registry, geometry_kind == col("geojson_type"), "left")


def is_spatial() -> Column:
    """Return whether ``column_type`` contains geometry or geography, with or without a subtype."""
    return col("column_type").contains("geometry") | col("column_type").contains(
        "geography"
    )


def describe_spatial_columns(columns: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the geometry and geography columns with their subtype, SRID and GeoJSON schema."""
    column_type = col("column_type")
    return match_geometry_schemas(columns.filter(is_spatial()), registry).select(
        *TABLE_KEY,
        "column_name",
        "column_type",
        column_types.geometry_subtype(column_type).alias("subtype"),
        column_types.geometry_srid(column_type).alias("srid"),
        "geojson_type",
        "json_schema",
    )


def map_json_types(columns: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``json_type``, the JSON Schema fragment for each column's declared type.

    A lake has far fewer distinct type strings than columns, so each type is mapped only once.
    """
    minified_registry = registry.withColumn(
        "json_schema", to_json(parse_json("json_schema"))
    )
    distinct_types = match_geometry_schemas(
        columns.select("column_type").distinct(), minified_registry
    )
    json_type = column_types.json_type(col("column_type"), col("json_schema"))
    type_lookup = distinct_types.select("column_type", json_type.alias("json_type"))
    return join_lookup(columns, type_lookup, ["column_type"]).select(
        *columns.columns, "json_type"
    )


def build_json_schemas(typed_columns: DataFrame, strict: bool = False) -> DataFrame:
    """Aggregate the output of ``map_json_types`` into one draft-07 JSON Schema per relation.

    A table without not-null columns gets ``"required":null``, matching the catalog's existing
    format. This is invalid in draft-07, so ``strict`` writes an empty list instead.
    """
    member = struct(
        "column_name", format_json_member("column_name", "json_type").alias("text")
    )
    relations = typed_columns.groupBy(*TABLE_KEY).agg(
        count("*").alias("n_columns"),
        collect_required_columns().alias("required_columns"),
        format_json_object(collect_sorted_list(member)["text"]).alias("properties"),
    )
    json_schema = concat(
        lit(f'{{"$schema":"{DRAFT_07}","properties":'),
        "properties",
        lit(',"required":'),
        coalesce(to_json("required_columns"), lit("[]" if strict else "null")),
        lit(',"type":"object"}'),
    )
    return relations.withColumn("table_json_schema", json_schema).drop("properties")


def build_simplified_schemas(columns: DataFrame) -> DataFrame:
    """Build a ``simplified_schema`` per relation, listing name, type and desc in column order."""
    field = struct(
        col("column_name").alias("name"),
        column_types.simple_type(col("column_type")).alias("type"),
        lit(None).cast("string").alias("desc"),
    )
    fields = collect_sorted_list(struct("column_number", field.alias("entry")))["entry"]
    return columns.groupBy(*TABLE_KEY).agg(fields.alias("simplified_schema"))


def describe_tables(columns: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each relation's partition columns, column types, JSON Schema and simplified schema.

    ``columns`` must include ``is_partition``.
    """
    ordered_columns = collect_sorted_list(
        struct("column_number", "column_name", "column_type", "is_partition")
    )
    layouts = columns.groupBy(*TABLE_KEY).agg(
        F.filter(ordered_columns, lambda c: c["is_partition"])["column_name"].alias(
            "partition_columns"
        ),
        ordered_columns["column_type"].alias("column_types"),
    )
    json_schemas = build_json_schemas(map_json_types(columns, registry))
    table_metadata = layouts.join(
        json_schemas.select(*TABLE_KEY, "table_json_schema"), TABLE_KEY
    )
    return table_metadata.join(build_simplified_schemas(columns), TABLE_KEY)


def simplified_schema_json() -> Column:
    """Serialize ``simplified_schema`` to the catalog's JSON format, preserving null fields."""
    return to_json("simplified_schema", KEEP_NULLS)
