import json
from milepost.model import GEOJSON_SCHEMAS_TABLE
from milepost.sources.lake import Lake
from tests.compare import by_key, rows


def text(column_type, **constraints):
    return {"type": "string", "minLength": 0, **constraints, "$comment": column_type}


def integer_schema(column_type, minimum, maximum):
    return {
        "type": "integer",
        "minimum": minimum,
        "maximum": maximum,
        "$comment": column_type,
    }


def array_schema(column_type, items):
    return {"type": "array", "items": items, "$comment": column_type}


SINGLE_CHAR_SCHEMA = {"type": "string", "minLength": 1, "maxLength": 1}
REGISTRY = {
    name: {"title": f"é {name}"} for name in ("Point", "Geometry", "GeometryCollection")
}
# Maps each PostgreSQL column type to its JSON Schema fragment and simplified type name.
TYPES = {
    "boolean": ({"type": "boolean"}, "boolean"),
    '"char"': (SINGLE_CHAR_SCHEMA, "string"),
    "character(2)": (text("character(2)", minLength=2, maxLength=2), "string"),
    "character varying(9)": (text("character varying(9)", maxLength=9), "string"),
    "character varying": (text("character varying"), "string"),
    "text": (text("text"), "string"),
    "smallint": (integer_schema("smallint", -32768, 32767), "integer"),
    "integer": (integer_schema("integer", -2147483648, 2147483647), "integer"),
    "bigint": (
        integer_schema("bigint", -9223372036854775808, 9223372036854775807),
        "integer",
    ),
    "smallserial": (integer_schema("smallserial", 1, 32767), "integer"),
    "serial": (integer_schema("serial", 1, 2147483647), "integer"),
    "bigserial": (integer_schema("bigserial", 1, 9223372036854775807), "integer"),
    "numeric(10,2)": ({"type": "number", "$comment": "numeric(10,2)"}, "number"),
    "date": (
        {"type": "string", "format": "date-time", "description": "date"},
        "string",
    ),
    "text[]": (array_schema("text[]", text("text")), "array"),
    '"char"[]': (array_schema('"char"[]', SINGLE_CHAR_SCHEMA), "array"),
    "public.geometry(PointZ,4326)": (REGISTRY["Point"], "object"),
    "geometry(GeometryCollection)": (REGISTRY["GeometryCollection"], "object"),
    "geometry(Geometry,4326)": (REGISTRY["Geometry"], None),
}


def to_compact_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_missing_geojson_schemas_fall_back_to_defaults(spark, tmp_path):
    registry = by_key(
        Lake(spark, tmp_path).read(GEOJSON_SCHEMAS_TABLE), "geojson_type", "json_schema"
    )
    assert len(registry) == 10
    assert json.loads(registry["Point"])["properties"]["coordinates"]["minItems"] == 2
