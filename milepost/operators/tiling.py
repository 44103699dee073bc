"""Clip shapes to web map tiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_and,
    coalesce,
    col,
    explode,
    expr,
    format_string,
    lit,
    sequence,
    to_json,
)

from milepost.functions import tiles
from milepost.functions.json_text import KEEP_NULLS
from milepost.model import STATE_YEAR
from milepost.operators.shapes import OFF_GLOBE, parse_valid_shapes_with_copies

TILE_KEY = ["z", "x", "y"]
MAX_ZOOM = 24
RESOLUTION = 4096
# A layer's state and year must be valid because they become part of the tile path.
_HAS_LAYER = r"state RLIKE r'\A\w+\z' AND data_year BETWEEN 1 AND 9999"


def extract_drawable_pieces(shapes: DataFrame) -> DataFrame:
    """Explode valid shapes in valid layers into one row per Polygon, MultiLineString or MultiPoint.

    ``is_on_globe`` is false for pieces with out-of-bounds coordinates, which cannot be rendered.
    """
    key_columns = ["shape_id", *STATE_YEAR]
    geometry_type = """CASE WHEN part.type LIKE '%Point' THEN 'MultiPoint'
                   WHEN part.type LIKE '%LineString' THEN 'MultiLineString' ELSE 'Polygon' END"""
    paths_2d = "transform(paths, path -> transform(path, point -> slice(point, 1, 2)))"
    is_open = "kind = 'Polygon' AND path[0] != element_at(path, -1)"
    closed_paths = (
        f"transform(paths, path -> IF({is_open}, array_append(path, path[0]), path))"
    )
    properties = coalesce(
        "copies.properties", to_json("features.properties", KEEP_NULLS)
    )
    return (
        parse_valid_shapes_with_copies(shapes.filter(_HAS_LAYER))
        .selectExpr(*key_columns, "inline(arrays_zip(features, geometries, copies))")
        .select(
            *key_columns,
            properties.alias("properties"),
            explode("geometries").alias("part"),
        )
        .selectExpr(
            *key_columns,
            "properties",
            f"{geometry_type} AS kind",
            "explode(part.polygons) AS paths",
        )
        .filter("size(flatten(paths)) > 0")
        .withColumn("is_on_globe", expr(f"NOT exists(flatten(paths), {OFF_GLOBE})"))
        .withColumn("paths", expr(paths_2d))
        .withColumn("paths", expr(closed_paths))
    )


def find_undrawn_shapes(shapes: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return the shapes that are fully or partially missing from the tiles, with a ``reason``."""
    bounds_checks = pieces.groupBy("shape_id").agg(
        bool_and("is_on_globe").alias("is_on_globe")
    )
    reason = f"""CASE WHEN ({_HAS_LAYER}) IS NOT TRUE THEN 'NO_LAYER'
                      WHEN is_on_globe IS NULL THEN 'INVALID_OR_EMPTY'
                      WHEN NOT is_on_globe THEN 'OFF_GLOBE' END"""
    reasons = shapes.join(bounds_checks, "shape_id", "left").selectExpr(
        "shape_id", f"{reason} AS reason"
    )
    return reasons.filter("reason IS NOT NULL")


def clip_to_tiles(
    pieces: DataFrame, zooms: Sequence[int], resolution: int = 0
) -> DataFrame:
    """Return one row per piece and intersecting tile, with the clipped GeoJSON in ``feature``.

    Pieces are clipped to grid columns first and then to tiles, so a long diagonal line generates
    rows only for the tiles it intersects, rather than for every tile in its bounding box.
    If ``resolution`` is set, lines and rings are simplified to that many steps across a tile.
    """
    if not zooms or not all(0 <= zoom <= MAX_ZOOM for zoom in zooms):
        raise ValueError(f"Give one or more zoom levels from 0 to {MAX_ZOOM}")
    n_tiles = expr("shiftleft(1L, z)")
    x = col("x")
    y = col("y")
    west, east = _extent(tiles.LONGITUDE)
    south, north = _extent(tiles.LATITUDE)

    zoomed = pieces.withColumn("z", explode(lit(sorted(set(zooms)))))
    grid_columns = zoomed.withColumn(
        "x", explode(sequence(tiles.tile_x(west, n_tiles), tiles.tile_x(east, n_tiles)))
    )
    grid_columns = _clip(
        grid_columns,
        tiles.LONGITUDE,
        tiles.west_edge(x, n_tiles),
        tiles.west_edge(x + 1, n_tiles),
    )
    cells = grid_columns.withColumn(
        "y",
        explode(sequence(tiles.tile_y(north, n_tiles), tiles.tile_y(south, n_tiles))),
    )
    cells = _clip(
        cells,
        tiles.LATITUDE,
        tiles.north_edge(y + 1, n_tiles),
        tiles.north_edge(y, n_tiles),
    )
    if resolution:
        step = f"360D / {resolution} / shiftleft(1L, z)"
        cells = cells.withColumn(
            "paths", expr(tiles.simplify_paths("paths", "kind", step))
        )
    return cells.select(
        *STATE_YEAR, *TILE_KEY, "shape_id", _feature_json().alias("feature")
    )


def _extent(axis: int) -> tuple[Column, Column]:
    coordinates = expr(f"transform(flatten(paths), point -> point[{axis}])")
    return array_min(coordinates), array_max(coordinates)


def _clip(pieces: DataFrame, axis: int, low: Column, high: Column) -> DataFrame:
    """Clip ``paths`` to ``[low, high]`` along ``axis`` and drop pieces that become empty."""
    is_inside = f"forall(flatten(paths), point -> point[{axis}] >= low AND point[{axis}] <= high)"
    clipped = f"IF({is_inside}, paths, {tiles.clip_paths('paths', 'kind', axis, 'low', 'high')})"
    return pieces.withColumns({"low": low, "high": high}).selectExpr(
        *pieces.drop("paths").columns,
        f"explode(filter(array({clipped}), rest -> size(rest) > 0)) AS paths",
    )


def _feature_json() -> Column:
    coordinates = expr(
        "IF(kind = 'MultiPoint', to_json(flatten(paths)), to_json(paths))"
    )
    return format_string(
        '{"type":"Feature","id":%d,"properties":%s,"geometry":{"type":"%s","coordinates":%s}}',
        "shape_id",
        coalesce("properties", lit("null")),
        "kind",
        coordinates,
    )
