"""Tests for GeoJSON processing. Inputs are synthetic, and many are deliberately malformed."""

import json
import random
from pathlib import Path

from milepost.functions.geojson import GEOJSON_TYPES, build_geojson_schema
from milepost.functions.json_limits import fit_to_parser_limits
from milepost.model import GEOJSON_SCHEMAS_TABLE, SHAPES
from milepost.operators.describe import build_geojson_registry
from milepost.operators.shapes import validate_geojson
from milepost.plans import publishing, spatial
from milepost.sources.lake import Lake
from milepost.streaming.roads import stream_geojson_quarantine
from tests.compare import by_key, rows
from tests.odd_lake import corrupt_json, random_geojson

POINT = '{"type":"Point","coordinates":[1,2]}'
CASES = [
    ("Point", '{"type":"Point","coordinates":[999,2,3],"extra":{"type":1}}', True),
    ("Point", ' {"coordinates" : [1e400, -0.0E-2],\n"t\\u0079pe":"Point"}\n', True),
    ("Point", '{"type":"Point","coordinates":[1,' + "9" * 60 + "]}", True),
    ("Point", '{"type":"Point","coordinates":[1]}', False),
    ("Point", '{"type":"Point","coordinates":["1",2]}', False),
    ("Point", '{"type":"Point","coordinates":[1,2,null]}', False),
    ("Point", '{"type":"Point","coordinates":[1,NaN]}', False),
    ("Point", '{"type":"Point","coordinates":[1,02]}', False),
    ("Point", '{"type":"Point","coordinates":[1,2,]}', False),
    ("Point", '{"type":"Point","coordinates":[1,2],"bbox":[0,0,1]}', False),
    ("Point", '{"type":"Point","coordinates":[1,2],"bbox":null}', False),
    ("Point", '{"type":"Point","coordinates":[1,2],"extra":{"a":1,"a":1}}', False),
    ("Point", '{"Type":"Point","Coordinates":[1,2]}', False),
    ("Point", POINT.replace('"', "'"), False),
    ("Point", json.dumps(POINT), False),
    *(
        ("Point", POINT + suffix, False)
        for suffix in (" x", "}", "]", POINT, ',"seal":0}', ',"other":1')
    ),
    ("Point", "", False),
    ("Point", None, None),
    ("point", POINT, False),
    (None, POINT, False),
    ("Geometry", POINT, True),
    ("Geometry", '{"type":"GeometryCollection","geometries":[]}', False),
    ("LineString", '{"type":"LineString","coordinates":[[0,0]]}', False),
    ("Polygon", '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,1]]]}', True),
    ("Polygon", '{"type":"Polygon","coordinates":[[[0,0],[1,0],[0,0]]]}', False),
    ("MultiPoint", '{"type":"MultiPoint","coordinates":[]}', True),
    ("MultiPolygon", '{"type":"MultiPolygon","coordinates":[[]]}', True),
    ("MultiPolygon", '{"type":"MultiPolygon","coordinates":[[[]]]}', False),
    ("Feature", '{"type":"Feature","properties":null,"geometry":null}', True),
    ("Feature", '{"type":"Feature","geometry":null}', False),
    ("Feature", '{"type":"Feature","properties":{}}', False),
    ("Feature", '{"type":"Feature","id":null,"properties":{},"geometry":null}', False),
    ("FeatureCollection", '{"type":"FeatureCollection","features":[]}', True),
    ("FeatureCollection", '{"type":"FeatureCollection","features":[null]}', False),
]
JSON_TYPES = {
    "object": [dict],
    "array": [list],
    "string": [str],
    "number": [int, float],
    "null": [type(None)],
}


def matches_schema(value, schema: dict) -> bool:
    """Return whether a value satisfies a JSON Schema.

    Only the keywords used by the GeoJSON schemas are supported.
    """
    types = schema.get("type", [])
    types = [types] if isinstance(types, str) else types
    if types and not any(type(value) in JSON_TYPES[json_type] for json_type in types):
        return False
    if "oneOf" in schema:
        return sum(matches_schema(value, option) for option in schema["oneOf"]) == 1
    if "items" in schema:
        has_min_items = len(value) >= schema.get("minItems", 0)
        return has_min_items and all(
            matches_schema(item, schema["items"]) for item in value
        )
    properties = schema.get("properties", {})
    return (
        value == schema.get("const", value)
        and all(name in value for name in schema.get("required", []))
        and all(
            matches_schema(value[name], subschema)
            for name, subschema in properties.items()
            if name in value
        )
    )


def collect_validation_results(spark, cases) -> list[tuple]:
    records = [
        (i, geojson_type, text) for i, (geojson_type, text, _) in enumerate(cases)
    ]
    shapes_df = spark.createDataFrame(
        records, "id int, geojson_type string, geojson string"
    )
    results = rows(validate_geojson(shapes_df))
    assert all(
        (reason is not None) == (is_valid is False) for *_, is_valid, reason in results
    )
    return [row[1:4] for row in results]


def test_validates_known_edge_cases(spark):
    assert collect_validation_results(spark, CASES) == CASES


def test_validation_matches_published_schemas_on_fuzzed_input(spark, samples):
    registry_df = Lake(spark, samples / "sf0.001").read(GEOJSON_SCHEMAS_TABLE)
    schemas = {
        geojson_type: json.loads(text) for geojson_type, text in registry_df.collect()
    }
    rng, cases = random.Random(2), []
    for _ in range(4000):
        geojson_type = rng.choice(GEOJSON_TYPES)
        value = random_geojson(
            rng, rng.choice([geojson_type] * 9 + [rng.choice(GEOJSON_TYPES)])
        )
        value = corrupt_json(rng, value) if rng.random() < 0.8 else value
        assert matches_schema(value, schemas[geojson_type]) == matches_schema(
            value, build_geojson_schema(geojson_type)
        )
        cases.append(
            (
                geojson_type,
                json.dumps(value),
                matches_schema(value, schemas[geojson_type]),
            )
        )

    assert sum(is_valid for *_, is_valid in cases) in range(800, 3000)
    assert collect_validation_results(spark, cases) == cases


def test_long_linestring_is_fully_parsed(spark, lake):
    positions = [[n / 1000, 1.0] for n in range(30_000)]
    for shape_id, last_position in enumerate([[200, 1], [1, "1"]]):
        text = json.dumps(
            {"type": "LineString", "coordinates": [*positions, last_position]}
        )
        lake.add(
            SHAPES,
            {"shape_id": shape_id, "geojson_type": "LineString", "geojson": text},
        )
    actual = rows(spatial.geojson_bounds(spark, lake.write()), "n_positions", "east")
    assert actual == [(30_001, 200.0)]
    assert rows(spatial.geometry_quality_audit(spark, lake.write())) == [
        (0, "OFF_GLOBE", 1)
    ]


def test_audit_compares_only_longitude_and_latitude(spark, lake):
    closed = [[0, 0, 5], [1, 0], [1.0, 0, 9], [0, 0]]
    unclosed = [[0, 0], [1, 0], [1, 1], [180, 90]]
    geometries = [
        {"type": "Polygon", "coordinates": [closed, unclosed]},
        {"type": "MultiPoint", "coordinates": [[0, 91], [0, 91]]},
    ]
    text = json.dumps(
        {"type": "GeometryCollection", "geometries": geometries, "bbox": [0, 0, 1, 1]}
    )
    lake.add(
        SHAPES, {"shape_id": 1, "geojson_type": "GeometryCollection", "geojson": text}
    )
    actual = by_key(
        spatial.geometry_quality_audit(spark, lake.write()), "problem", "n_cases"
    )
    assert actual == {
        "OPEN_RING": 1,
        "REPEATED_POSITION": 1,
        "OFF_GLOBE": 2,
        "OUTSIDE_BBOX": 3,
    }


def test_flatten_features_preserves_geometry(spark, lake):
    geometries = [
        None,
        {"type": "Point", "coordinates": [0.1 + 0.2, -1e-7, 3], "note": None},
    ]
    features = [
        {"type": "Feature", "properties": {"road": 5, "miles": 2}, "geometry": g}
        for g in geometries
    ]
    text = json.dumps({"type": "FeatureCollection", "features": features})
    lake.add(
        SHAPES, {"shape_id": 1, "geojson_type": "FeatureCollection", "geojson": text}
    )

    actual = by_key(
        spatial.flatten_features(spark, lake.write()),
        "feature_index",
        "road",
        "miles",
        "geometry",
    )
    assert actual[0] == (None, 2.0, None)
    assert json.loads(actual[1][2]) == geometries[1]


def test_values_exceeding_parser_limits_are_valid_and_reach_downstream_jobs(
    spark, lake
):
    nested_template = '"deep":' + "[" * 5000 + "%s" + "]" * 5000
    valid = [
        nested_template % "",
        '"number":' + "1" * 1100,
        '"within":' + '{"]":' * 990 + "1" + "}" * 990,
        f'"{"n" * 60_000}1":1,"{"n" * 60_000}2":2',
        f'"text":"{"t" * 21_000_000}"',
        r'"\ud800":1,"\ud801":2,"\\ud800\udc00":3,"\\ud800\udc01":4',
    ]
    invalid = [
        nested_template % '{"a":1,"a":2}',
        nested_template % "1,",
        r'"\ud800":1,"\uD800":2',
    ]
    for shape_id, members in enumerate(valid + invalid):
        text = f'{{"type":"Feature","geometry":{POINT},"properties":{{{members},"road":"é"}}}}'
        lake.add(
            SHAPES, {"shape_id": shape_id, "geojson_type": "Feature", "geojson": text}
        )

    actual = by_key(
        spatial.validate_geojson(spark, lake.write()), "shape_id", "is_valid"
    )
    assert actual == {shape_id: shape_id < 6 for shape_id in range(9)}
    features_df = spatial.flatten_features(spark, lake.write())
    assert rows(features_df, "shape_id", "road", "n_positions") == [
        (n, "é", 1) for n in range(6)
    ]
    counts_df = stream_geojson_quarantine(spark, lake.write())
    assert rows(counts_df, "n_accepted", "n_quarantined") == [(6, 3)]


def test_values_exceeding_parser_limits_are_not_truncated(spark, lake, location):
    oversized_members = (
        f'"deep":{"[" * 300}7{"]" * 300},"{"n" * 60_000}":{"1" * 1100},"\\ud800":"],:"'
    )
    road = "r" * 20_000_001
    geometry = f"{POINT[:-1]},{oversized_members}}}"
    properties = f'{{{oversized_members},"road":"{road}"}}'
    feature_template = '{"type":"Feature",\n"geometry": %s, "properties": %s}'
    features_json = ", ".join(
        [feature_template % ("null", "null"), feature_template % (geometry, properties)]
    )
    texts = {
        "FeatureCollection": f'{{"type":"FeatureCollection","features":[{features_json}]}}',
        "Feature": feature_template % (geometry, '{"road":5}'),
    }
    for shape_id, (geojson_type, text) in enumerate(texts.items()):
        layer = {"state": "ny", "data_year": 2021}
        lake.add(
            SHAPES,
            {"shape_id": shape_id, "geojson_type": geojson_type, "geojson": text}
            | layer,
        )

    features_df = spatial.flatten_features(spark, lake.write())
    actual = rows(features_df, "shape_id", "feature_index", "road", "geometry")
    assert [row[3] for row in actual] == [None, geometry, geometry]
    assert [row[2] and len(row[2]) for row in actual] == [None, len(road), None]
    publishing.publish_map_tiles(spark, lake.write(), location, zooms=[0])
    (tile_path,) = Path(location).rglob("*.geojson")
    assert tile_path.read_text().count(properties) == 1


def test_fit_to_parser_limits_matches_strict_json_parser():
    def parse_strict(text):
        def reject_duplicate_keys(pairs):
            return dict(pairs) if len(dict(pairs)) == len(pairs) else int("repeated")

        try:
            return [
                json.loads(
                    text, object_pairs_hook=reject_duplicate_keys, parse_constant=int
                )
            ]
        except ValueError:
            return None

    rng = random.Random(1)
    tokens = [*'[]{},: 01-.e"\\\n', '"a":', '"\\u0061":', "null", "NaN"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(50_000)]
    for text in texts + [text for _, text, _ in CASES if text]:
        normalized = fit_to_parser_limits(text)
        assert (normalized and [json.loads(normalized)]) == parse_strict(text), text
    assert fit_to_parser_limits(f"[0.5{'0' * 2000},-{'9' * 2000}]") == "[0.5,-1e999]"


def test_built_in_schemas_have_top_level_id_and_nested_titles(spark):
    feature_schema = json.loads(
        by_key(build_geojson_registry(spark), "geojson_type", "json_schema")["Feature"]
    )
    assert feature_schema["$id"] == "https://geojson.org/schema/Feature.json"
    point_schema = feature_schema["properties"]["geometry"]["oneOf"][1]
    assert (feature_schema["title"], point_schema["title"]) == (
        "GeoJSON Feature",
        "GeoJSON Point",
    )
    assert "$id" not in point_schema
