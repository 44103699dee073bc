import csv
import itertools
import json
import math
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from milepost.functions.geojson import build_geojson_schema
from milepost.model import SHAPES, VIEWS_TABLE
from milepost.operators.tiling import clip_to_tiles, extract_drawable_pieces
from milepost.plans import publishing
from milepost.plans.loads import load_shape_views
from milepost.sources import exports
from milepost.sources.lake import Lake
from milepost.sources.store import TableStore
from tests.compare import assert_same_rows, rows, run_sql
from tests.lakes import download_name, make_segment
from tests.test_geojson import matches_schema


def export_folder(spark, location, name) -> Path:
    (folder,) = TableStore(spark, location).folders(name)
    return Path(folder.removeprefix("file:"))


def add_shape(lake, shape_id, geom_type, coordinates):
    geojson = json.dumps({"type": geom_type, "coordinates": coordinates})
    layer = {"state": "ny", "data_year": 2020}
    lake.add(
        SHAPES,
        {"shape_id": shape_id, "geojson_type": geom_type, "geojson": geojson} | layer,
    )


def tile_bounds(z, x, y):
    def to_latitude(tile_y):
        return math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * tile_y / 2**z))))

    return (
        x / 2**z * 360 - 180,
        to_latitude(y + 1),
        (x + 1) / 2**z * 360 - 180,
        to_latitude(y),
    )


def measure(geom_type, paths):
    """Return the point count, line length or signed ring area, depending on the geometry type."""
    if geom_type == "MultiPoint":
        return len(paths)
    edges = [edge for path in paths for edge in itertools.pairwise(path)]
    if geom_type == "MultiLineString":
        return sum(math.dist(a, b) for a, b in edges)
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in edges) / 2


def test_csv_export_returns_latest_rows(spark, any_lake):
    latest_query = (
        "SELECT state, data_year, unnest(content) FROM download_rows WHERE is_latest"
    )
    exported = publishing.export_snapshot_csv(spark, any_lake)
    assert_same_rows(exported.toArrow().to_pylist(), run_sql(any_lake, latest_query))


def test_csv_round_trip_preserves_edge_case_strings_and_numbers(spark, location):
    tokens = [
        "",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\r",
        "\n",
        "\x00",
        "#",
        "﻿",
        " ",
        "a",
        "😀",
    ]
    texts = [
        None,
        *sorted({"".join(triple) for triple in itertools.product(tokens, repeat=3)}),
    ]
    numbers = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        5e-324,
        2e-3,
        1.7976931348623157e308,
    ]
    data = [
        (text, number, text, "09")
        for text, number in zip(texts, itertools.cycle(numbers))
    ]
    data += [(None, None, None, "09"), ("", None, None, "9")]
    df = spark.createDataFrame(
        data, "first string, number double, last string, code string"
    )

    exports.write_csv(df, location, ["code"])
    actual = exports.read_csv(spark, location, df.schema).collect()
    assert sorted(repr(tuple(row)) for row in actual) == sorted(map(repr, data))


def test_csv_export_overwrites_on_rerun_and_parses_as_standard_csv(
    spark, lake, location
):
    for day, road in enumerate(["old", 'say "hi",\nthen go'], start=1):
        lake.snapshot(download_name(day), [make_segment("007", road=road)])
        publishing.export_snapshot_csv(spark, lake.write(), location)

    folder = export_folder(spark, location, publishing.CSV_EXPORT)
    (path,) = folder.glob("state=ny/data_year=2020/*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        assert [(row["tmc"], row["road"]) for row in csv.DictReader(file)] == [
            ("007", road)
        ]


@pytest.mark.parametrize("text", ["a,b\n1,x\n", "a,b\n1\n", "b,a\n1,2\n"])
def test_read_csv_raises_on_malformed_input(spark, tmp_path, text):
    (tmp_path / "part.csv").write_text(text)
    with pytest.raises(Exception, match="MALFORMED|header"):
        exports.read_csv(
            spark, str(tmp_path), StructType.fromDDL("a int, b int")
        ).collect()


def test_exported_features_match_latest_segments(spark, any_lake):
    def finite_or_none(value):
        return value if value is not None and math.isfinite(value) else None

    expected = {}
    for row in run_sql(any_lake, "FROM latest_segments"):
        line = [
            [finite_or_none(row[f"{end}_lon"]), finite_or_none(row[f"{end}_lat"])]
            for end in ("start", "end")
        ]
        properties = {name: row[name] for name in ("road", "direction", "aadt")}
        expected[row["state"], row["data_year"], row["tmc"]] = {
            "type": "Feature",
            "id": row["tmc"],
            "properties": properties | {"miles": finite_or_none(row["miles"])},
            "geometry": (
                None
                if None in sum(line, [])
                else {
                    "type": "LineString",
                    "coordinates": line,
                }
            ),
        }

    exported = publishing.export_segment_features(spark, any_lake).collect()
    assert len(exported) == len(expected)
    for row in exported:
        feature = expected[row[:3]]
        assert json.loads(row.feature) == feature
        assert {name: row[name] for name in feature["properties"]} == feature[
            "properties"
        ]
        assert row.coordinates == (feature["geometry"] or {}).get("coordinates")


def test_clipping_respects_tile_bounds_and_preserves_total_measure(spark, lake):
    rng, expected = random.Random(4), {}
    for shape_id in range(60):
        path = [
            [rng.uniform(-100, -60), rng.uniform(20, 60)]
            for _ in range(rng.randrange(4, 9))
        ]
        geom_type, coordinates = rng.choice(
            [
                ("MultiPoint", path),
                ("MultiLineString", [path[:2], path[2:]]),
                ("Polygon", [[*path, path[0]]]),
            ]
        )
        add_shape(lake, shape_id, geom_type, coordinates)
        expected |= {
            (shape_id, z): pytest.approx(measure(geom_type, coordinates))
            for z in (0, 5)
        }

    totals = defaultdict(float)
    for tile in clip_to_tiles(
        extract_drawable_pieces(Lake(spark, lake.write()).shapes()), [0, 5]
    ).collect():
        geom_type, coordinates = json.loads(tile.feature)["geometry"].values()
        west, south, east, north = tile_bounds(tile.z, tile.x, tile.y)
        for lon, lat in (
            coordinates if geom_type == "MultiPoint" else itertools.chain(*coordinates)
        ):
            assert (
                west - 1e-9 <= lon <= east + 1e-9
                and south - 1e-9 <= lat <= north + 1e-9
            )
        assert geom_type != "Polygon" or all(
            ring[0] == ring[-1] for ring in coordinates
        )
        totals[tile.shape_id, tile.z] += measure(geom_type, coordinates)
    assert totals == expected


def test_open_ring_is_closed_before_clipping(spark, lake):
    add_shape(lake, 1, "Polygon", [[[10, 1], [10, 3], [-10, 3], [-10, 1]]])
    halves = clip_to_tiles(
        extract_drawable_pieces(Lake(spark, lake.write()).shapes()), [1]
    ).collect()
    assert [
        measure(*json.loads(half.feature)["geometry"].values()) for half in halves
    ] == [20, 20]


def test_layer_view_links_to_published_tiles(spark, lake, location):
    add_shape(lake.road_catalog(), 1, "Point", [-74.0, 40.7])
    add_shape(lake, 2, "Point", [-740.0, 40.7])
    add_shape(lake, 3, "Point", [1])
    lake.add(SHAPES, {"shape_id": 4})
    load_shape_views(spark, lake.write(), location)
    (tile,) = publishing.publish_map_tiles(
        spark, lake.write(), location, zooms=[10]
    ).collect()

    assert (tile.z, tile.x, tile.y, tile.n_features, tile.view_id) == (
        10,
        301,
        385,
        1,
        1,
    )
    text = Path(
        tile.tiles_url.format(**tile.asDict()).removeprefix("file:")
    ).read_text()
    assert matches_schema(json.loads(text), build_geojson_schema("FeatureCollection"))
    assert len(text) == tile.n_bytes
    assert [f["geometry"]["coordinates"] for f in json.loads(text)["features"]] == [
        [[-74.0, 40.7]]
    ]
    undrawn = TableStore(spark, location).read(publishing.UNDRAWN_SHAPES)
    assert rows(undrawn) == [(2, "OFF_GLOBE"), (3, "INVALID_OR_EMPTY"), (4, "NO_LAYER")]

    publishing.publish_map_tiles(
        spark, lake.write(), location, [2], base_url="https://maps.example/"
    )
    views = TableStore(spark, location).read(VIEWS_TABLE)
    ((state_code, url),) = rows(views, "geography_version", "tiles_url")
    assert state_code == "36" and url.startswith("https://maps.example/map_tiles/")


def test_low_zoom_tiles_simplify_geometry_without_dropping_features(
    spark, lake, location
):
    add_shape(
        lake.road_catalog(), 1, "LineString", [[10 + n / 1000, 10] for n in range(1001)]
    )
    add_shape(lake, 2, "Polygon", [[[10, 10], [10.001, 10], [10, 10.001], [10, 10]]])
    (tile,) = publishing.publish_map_tiles(
        spark, lake.write(), location, zooms=[0]
    ).collect()

    text = Path(tile.tiles_url.format(z=0, x=0, y=0).removeprefix("file:")).read_text()
    (line,), (ring,) = (
        f["geometry"]["coordinates"] for f in json.loads(text)["features"]
    )
    assert (line[0], line[-1], len(ring)) == ([10, 10], [11, 10], 4) and len(line) < 20
