"""GeoJSON validation and geometry metrics.

Typical input is parsed once with built-in functions, and geometries are never shuffled. The input
DataFrame holds the GeoJSON text in ``geojson`` and its expected type in ``geojson_type``.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    forall,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from milepost.functions import geojson
from milepost.functions.json_limits import (
    decode_json_string,
    split_raw_elements,
    split_raw_members,
)
from milepost.functions.json_text import (
    KEEP_NULLS,
    as_number,
    as_string,
    get_member,
    parse_with_fallback,
)
from milepost.functions.values import finite_or_null
from milepost.model import STATE_YEAR
from milepost.operators.execution import materialize
from milepost.operators.stack import SnapshotStack

END_POINTS = ["start_lon", "start_lat", "end_lon", "end_lat"]
FEATURE_PROPERTIES = ["road", "direction", "miles", "aadt"]
OFF_GLOBE = "point -> abs(point[0]) > 180 OR abs(point[1]) > 90"
_HAS_FEATURES = "geojson_type IN ('Feature', 'FeatureCollection')"
_COPIED_FIELDS = ["properties", "geometry", "road"]


def validate_geojson(shapes: DataFrame) -> DataFrame:
    """Add ``is_valid`` (null for null input) and the validation failure ``reason``."""
    result = (
        "struct(IF(geojson IS NULL, NULL, fault IS NULL) AS is_valid, fault AS reason)"
    )
    # The generator stops Spark from duplicating the parse expression in downstream filters.
    return _parse_geojson(shapes).selectExpr(
        *shapes.columns, f"inline(array({result}))"
    )


def parse_valid_shapes(shapes: DataFrame) -> DataFrame:
    """Parse the shapes and return only the valid ones.

    ``document`` is the parsed value as a variant and ``features`` lists its features, if any.
    ``geometries`` holds the geometry parts of each feature, or of the standalone geometry.
    """
    return _parse_valid_shapes(shapes)


def parse_valid_shapes_with_copies(shapes: DataFrame) -> DataFrame:
    """Like ``parse_valid_shapes``, but add ``copies`` for jobs that output the original values.

    Documents that exceed the parser's limits have placeholders in their variants. For those,
    ``copies`` holds each feature's full ``properties``, ``geometry`` and ``road``. It is empty for
    all other documents.
    """
    original = expr(f"IF({_HAS_FEATURES}, original, NULL)")
    fields = ", ".join(f"{name}: string" for name in _COPIED_FIELDS)
    copies = arrow_udf(_copy_features, f"array<struct<{fields}>>")(original)
    return (
        _parse_valid_shapes(shapes, "original")
        .withColumn("copies", copies)
        .drop("original")
    )


def compute_shape_bounds(shapes: DataFrame) -> DataFrame:
    """Compute each valid shape's ``n_positions`` and bounds, without wrapping coordinates."""
    positions = geojson.extract_positions("flatten(geometries)")
    axes = {
        "longitudes": expr(f"transform({positions}, point -> point[0])"),
        "latitudes": expr(f"transform({positions}, point -> point[1])"),
    }
    return (
        parse_valid_shapes(shapes)
        .withColumns(axes)
        .selectExpr(
            *shapes.drop("geojson").columns,
            "bigint(size(longitudes)) AS n_positions",
            "array_min(longitudes) AS west",
            "array_min(latitudes) AS south",
            "array_max(longitudes) AS east",
            "array_max(latitudes) AS north",
        )
    )


def audit_geometries(shapes: DataFrame) -> DataFrame:
    """Return one row per valid shape and type of problem that schema validation cannot detect."""
    rings = geojson.extract_paths("parts", "Polygon", "MultiPolygon")
    lines = geojson.extract_paths(
        "parts", "LineString", "MultiLineString", "Polygon", "MultiPolygon"
    )
    repeats = (
        "filter(line, (point, i) -> slice(point, 1, 2) = slice(get(line, i - 1), 1, 2))"
    )
    in_bbox = (
        "point[0] BETWEEN box[0] AND box[2] AND point[1] BETWEEN box[1] AND box[3]"
    )
    checks = {
        "OPEN_RING": f"""size(filter({rings},
            ring -> slice(ring[0], 1, 2) != slice(element_at(ring, -1), 1, 2)))""",
        "OFF_GLOBE": f"size(filter(points, {OFF_GLOBE}))",
        "REPEATED_POSITION": f"aggregate({lines}, 0, (n, line) -> n + size({repeats}))",
        "OUTSIDE_BBOX": f"IF(size(box) = 4, size(filter(points, point -> NOT ({in_bbox}))), 0)",
        "EMPTY": "IF(size(points) = 0, 1, 0)",
    }
    counts = ", ".join(
        f"'{problem}', bigint({count})" for problem, count in checks.items()
    )
    return (
        parse_valid_shapes(shapes)
        .selectExpr(
            "shape_id",
            "flatten(geometries) AS parts",
            f"{geojson.extract_positions('flatten(geometries)')} AS points",
            f"{geojson.read('document', 'array<double>', '$.bbox')} AS box",
        )
        .selectExpr("shape_id", f"explode(map({counts})) AS (problem, n_cases)")
        .filter("n_cases > 0")
    )


def flatten_features(shapes: DataFrame) -> DataFrame:
    """Flatten valid Features and FeatureCollections into one typed row per feature."""
    features = parse_valid_shapes_with_copies(shapes.filter(_HAS_FEATURES)).selectExpr(
        "shape_id",
        *STATE_YEAR,
        "tmc",
        "posexplode(arrays_zip(features, geometries, copies)) AS (feature_index, item)",
    )
    geometry = "item.features.geometry"
    geometry_json = f"coalesce(item.copies.geometry, to_json({geometry}))"
    road, miles = _road_properties(col("item.features.properties"))
    return features.select(
        "shape_id",
        "feature_index",
        *STATE_YEAR,
        "tmc",
        coalesce("item.copies.road", road).alias("road"),
        miles,
        expr(f"{geojson.read(geometry, 'string', '$.type')} AS geometry_type"),
        expr(
            f"bigint(size({geojson.extract_positions('item.geometries')})) AS n_positions"
        ),
        expr(f"IF(is_variant_null({geometry}), NULL, {geometry_json}) AS geometry"),
    )


def reconcile_shapes(shapes: DataFrame, downloads: SnapshotStack) -> DataFrame:
    """Reconcile each map layer by TMC code against the latest download for its state and year.

    Shapes that share a TMC code are deduplicated by keeping the highest ``shape_id``.
    """
    join_keys = ["tmc", *STATE_YEAR]
    properties = expr("IF(geojson_type = 'Feature', get(features, 0).properties, NULL)")
    deduped = materialize(
        parse_valid_shapes(shapes.dropna(subset=join_keys))
        .groupBy(*join_keys)
        .agg(F.max(struct("shape_id", *_road_properties(properties))).alias("shape"))
    )
    layers = downloads.latest.join(
        deduped.select(*STATE_YEAR).distinct(), STATE_YEAR, "left_semi"
    )
    segments = downloads.segments_of(layers, ["road", "miles"], by=STATE_YEAR)
    status = """CASE
        WHEN shape IS NULL THEN 'NO_SHAPE'
        WHEN is_segment IS NULL THEN 'NO_SEGMENT'
        WHEN shape.road IS NOT NULL AND NOT shape.road <=> road THEN 'DIFFERS'
        WHEN shape.miles IS NOT NULL AND NOT shape.miles <=> miles THEN 'DIFFERS'
        ELSE 'AGREES' END"""
    return (
        downloads.attach(deduped, downloads.latest.select(*STATE_YEAR), STATE_YEAR)
        .join(segments.withColumn("is_segment", lit(True)), join_keys, "full")
        .selectExpr(
            *STATE_YEAR, "tmc", "shape.shape_id", "road", "miles", f"{status} AS status"
        )
    )


def segment_feature() -> Column:
    """Serialize a segment as a GeoJSON Feature: a straight line between its endpoints, if known."""
    start_lon, start_lat, end_lon, end_lat = END_POINTS
    line = struct(
        lit("LineString").alias("type"),
        array(array(start_lon, start_lat), array(end_lon, end_lat)).alias(
            "coordinates"
        ),
    )
    has_endpoints = forall(array(*map(finite_or_null, END_POINTS)), isnotnull)
    properties = struct(*FEATURE_PROPERTIES).withField("miles", finite_or_null("miles"))
    feature = struct(
        lit("Feature").alias("type"),
        col("tmc").alias("id"),
        properties.alias("properties"),
        when(has_endpoints, line).alias("geometry"),
    )
    return to_json(feature, KEEP_NULLS)


def _parse_valid_shapes(shapes: DataFrame, *extra_columns: str) -> DataFrame:
    fields = ", ".join(["document", "features", "geometries", *extra_columns])
    parsed = f"IF(fault IS NULL, array(struct({fields})), NULL)"
    columns = shapes.drop("geojson").columns
    return _parse_geojson(shapes.filter("geojson IS NOT NULL")).selectExpr(
        *columns, f"inline({parsed})"
    )


def _copy_features(texts: pa.Array) -> pa.Array:
    def extract_fields(feature: dict[str, str]) -> tuple:
        road = split_raw_members(feature["properties"]).get("road", "null")
        road = decode_json_string(road) if road.startswith('"') else None
        return feature["properties"], feature["geometry"], road

    def extract_features(text: str) -> list[tuple]:
        members = split_raw_members(text)
        if decode_json_string(members["type"]) == "Feature":
            return [extract_fields(members)]
        return [
            extract_fields(split_raw_members(raw))
            for raw in split_raw_elements(members["features"])
        ]

    copies = [extract_features(text) if text else [] for text in texts.to_pylist()]
    return pa.array(
        copies, pa.list_(pa.struct([(name, pa.string()) for name in _COPIED_FIELDS]))
    )


def _road_properties(properties: Column) -> list[Column]:
    return [
        as_string(get_member(properties, "road")).alias("road"),
        as_number(get_member(properties, "miles")).alias("miles"),
    ]


def _parse_geojson(shapes: DataFrame) -> DataFrame:
    """Add ``document``, ``features``, ``geometries`` and ``fault`` (the first error, if any)."""
    features = f"""CASE geojson_type
        WHEN 'FeatureCollection'
            THEN {geojson.read("document", f"array<{geojson.FEATURE_SCHEMA}>", "$.features")}
        WHEN 'Feature' THEN array({geojson.read("document", geojson.FEATURE_SCHEMA)})
        ELSE array() END"""
    geometries = f"""transform(IF({_HAS_FEATURES}, features.geometry, array(document)),
        geometry -> {geojson.extract_geometry_parts("geometry")})"""
    actual_type = geojson.read("document", "string", "$.type")
    checks = {
        "the declared type is not a GeoJSON form": f"geojson_type IN {tuple(geojson.GEOJSON_TYPES)}",
        "the text is not strict JSON, or repeats a member name": "document IS NOT NULL",
        "the value is not an object of the declared type": f"""IF(geojson_type = 'Geometry',
            {actual_type} IN {tuple(geojson.GEOMETRY_SPECS)}, {actual_type} = geojson_type)""",
        "bbox is not a list of four or more numbers": geojson.bbox_is_valid(
            geojson.read("document", "struct<bbox: variant>")
        ),
        "a feature lacks a member, or has one of the wrong kind": (
            f"forall(features, feature -> {geojson.feature_is_valid('feature')})"
        ),
        "a geometry has the wrong type, nesting, numbers or length": (
            f"forall(flatten(geometries), part -> {geojson.part_is_valid('part')})"
        ),
    }
    error_cases = " ".join(
        f"WHEN ({check}) IS NOT TRUE THEN '{msg}'" for msg, check in checks.items()
    )
    return (
        parse_with_fallback(shapes, col("geojson"), "document")
        .withColumn("features", expr(features))
        .withColumn("geometries", expr(geometries))
        .withColumn(
            "fault", expr(f"CASE WHEN geojson IS NULL THEN NULL {error_cases} END")
        )
    )
