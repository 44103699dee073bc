"""Spark SQL variant expressions and JSON Schema documents for the ten GeoJSON types.

The expression builders take and return SQL strings, because they are nested inside the lambdas of
higher-order functions.
"""

from typing import NamedTuple

from milepost.functions.json_text import NUMBER_TYPES


class GeometrySpec(NamedTuple):
    """Coordinate nesting depth and minimum number of positions per path for a geometry type."""

    depth: int
    min_positions: int


# The six geometry types that have coordinates (RFC 7946), followed by all ten GeoJSON types.
GEOMETRY_SPECS = {
    "Point": GeometrySpec(depth=1, min_positions=0),
    "LineString": GeometrySpec(depth=2, min_positions=2),
    "Polygon": GeometrySpec(depth=3, min_positions=4),
    "MultiPoint": GeometrySpec(depth=2, min_positions=0),
    "MultiLineString": GeometrySpec(depth=3, min_positions=2),
    "MultiPolygon": GeometrySpec(depth=4, min_positions=4),
}
GEOJSON_TYPES = [
    *GEOMETRY_SPECS,
    "Geometry",
    "GeometryCollection",
    "Feature",
    "FeatureCollection",
]

# Reading members as variants preserves the distinction between a missing member and JSON null.
GEOMETRY_SCHEMA = "struct<type: string, bbox: variant, coordinates: variant>"
GEOMETRY_COLLECTION_SCHEMA = (
    f"struct<type: string, bbox: variant, geometries: array<{GEOMETRY_SCHEMA}>>"
)
FEATURE_SCHEMA = "struct<type: string, bbox: variant, id: variant, properties: variant, geometry: variant>"
_MAX_COORDINATE_DEPTH = max(spec.depth for spec in GEOMETRY_SPECS.values())


def read(variant: str, data_type: str, path: str = "$") -> str:
    """Cast a variant, or its member at ``path``, to a Spark type; null if the cast fails."""
    return f"try_variant_get({variant}, '{path}', '{data_type}')"


def variant_type_matches(variant: str, pattern: str) -> str:
    """Check whether a variant's inferred type matches a regular expression."""
    return f"schema_of_variant({variant}) RLIKE r'^(?:{pattern})'"


def bbox_is_valid(obj: str) -> str:
    """Check that an object's ``bbox`` is either missing or an array of at least four numbers."""
    bbox_array = read(f"{obj}.bbox", "array<double>")
    return f"""({obj}.bbox IS NULL OR
        ({_is_numeric_array(f"{obj}.bbox")} AND {_is_complete_array(bbox_array, at_least=4)}))"""


def feature_is_valid(feature: str) -> str:
    """Validate the members of a ``FEATURE_SCHEMA`` struct. Its geometry is validated separately."""
    return f"""({feature}.type = 'Feature'
        AND {feature}.geometry IS NOT NULL
        AND {variant_type_matches(f"{feature}.properties", "OBJECT|VOID")}
        AND ({feature}.id IS NULL OR {variant_type_matches(f"{feature}.id", f"STRING|{NUMBER_TYPES}")})
        AND {bbox_is_valid(feature)})"""


def extract_geometry_parts(geometry: str) -> str:
    """Extract the parts of a geometry variant as ``(type, is_sound, polygons)`` structs.

    JSON null yields an empty array, and a collection that is itself malformed yields null.
    Coordinates are normalized to MultiPolygon depth, so the same expressions handle all six types.
    """
    collection = read(geometry, GEOMETRY_COLLECTION_SCHEMA)
    geometries = f"""CASE
        WHEN is_variant_null({geometry}) THEN array()
        WHEN {read(geometry, "string", "$.type")} = 'GeometryCollection'
            THEN IF({bbox_is_valid(collection)}, {collection}.geometries, NULL)
        ELSE array({read(geometry, GEOMETRY_SCHEMA)}) END"""
    polygon_cases = " ".join(
        f"WHEN '{name}' THEN {_as_polygons('basic.coordinates', spec.depth)}"
        for name, spec in GEOMETRY_SPECS.items()
    )
    return f"""transform({geometries}, basic -> struct(
        basic.type AS type,
        {bbox_is_valid("basic")} AND {_is_numeric_array("basic.coordinates")} AS is_sound,
        CASE basic.type {polygon_cases} END AS polygons))"""


def part_is_valid(part: str) -> str:
    """Check that an ``extract_geometry_parts`` part has a known type and enough valid positions."""
    min_size_cases = " ".join(
        f"WHEN '{name}' THEN {spec.min_positions}"
        for name, spec in GEOMETRY_SPECS.items()
    )
    return f"""({part}.is_sound AND forall(flatten({part}.polygons), path ->
        array_size(path) >= CASE {part}.type {min_size_cases} END
        AND forall(path, point -> {_is_complete_array("point", at_least=2)})))"""


def extract_paths(parts: str, *types: str) -> str:
    """Extract the lines, rings and point lists from geometry parts, optionally filtered by type."""
    if types:
        parts = f"filter({parts}, part -> part.type IN ({', '.join(map(repr, types))}))"
    return f"flatten(flatten({parts}.polygons))"


def extract_positions(parts: str) -> str:
    """Extract all positions from geometry parts, including duplicates."""
    return f"flatten({extract_paths(parts)})"


def build_geojson_schema(geojson_type: str) -> dict:
    """Build a GeoJSON type's JSON Schema, accepting exactly what the expressions above accept."""
    title = {"title": f"GeoJSON {geojson_type}"}
    if geojson_type == "Geometry":
        return title | _any_geometry_schema()
    optional = {"bbox": _array_schema({"type": "number"}, at_least=4)}
    if geojson_type == "GeometryCollection":
        required = {"geometries": _array_schema(_any_geometry_schema())}
    elif geojson_type == "FeatureCollection":
        required = {"features": _array_schema(build_geojson_schema("Feature"))}
    elif geojson_type == "Feature":
        geometry_schemas = [
            build_geojson_schema(name)
            for name in (*GEOMETRY_SPECS, "GeometryCollection")
        ]
        required = {
            "properties": {"type": ["object", "null"]},
            "geometry": {"oneOf": [{"type": "null"}, *geometry_schemas]},
        }
        optional["id"] = {"type": ["number", "string"]}
    else:
        depth, min_positions = GEOMETRY_SPECS[geojson_type]
        coordinates = {"type": "number"}
        for min_items in (2, min_positions, 0, 0)[:depth]:
            coordinates = _array_schema(coordinates, min_items)
        required = {"coordinates": coordinates}
    properties = {"type": {"const": geojson_type}, **required, **optional}
    return title | {
        "type": "object",
        "required": ["type", *required],
        "properties": properties,
    }


def _any_geometry_schema() -> dict:
    return {
        "oneOf": [
            build_geojson_schema(geometry_type) for geometry_type in GEOMETRY_SPECS
        ]
    }


def _array_schema(items: dict, at_least: int = 0) -> dict:
    return {
        "type": "array",
        "items": items,
        **({"minItems": at_least} if at_least else {}),
    }


def _as_polygons(coordinates: str, depth: int) -> str:
    typed_array = read(coordinates, "array<" * depth + "double" + ">" * depth)
    return (
        "array(" * (_MAX_COORDINATE_DEPTH - depth)
        + typed_array
        + ")" * (_MAX_COORDINATE_DEPTH - depth)
    )


def _is_numeric_array(variant: str) -> str:
    """Check the inferred type, because a cast would coerce ``"1"`` and ``true`` to numbers."""
    return variant_type_matches(variant, f"(?:ARRAY<)+(?:{NUMBER_TYPES}|VOID)>")


def _is_complete_array(array: str, at_least: int) -> str:
    return (
        f"(array_size({array}) >= {at_least} AND forall({array}, n -> n IS NOT NULL))"
    )
