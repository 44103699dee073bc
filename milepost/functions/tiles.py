"""Web Mercator tile coordinates, and clipping of paths to a longitude or latitude range.

A path is an array of ``[longitude, latitude]`` positions. ``axis`` is the index of the coordinate
to clip on.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asinh,
    atan,
    degrees,
    floor,
    greatest,
    least,
    lit,
    radians,
    sinh,
    tan,
    when,
)

LONGITUDE, LATITUDE = 0, 1
# The latitude limit of the square Web Mercator map.
MAX_LATITUDE = math.degrees(math.atan(math.sinh(math.pi)))


def tile_x(longitude: Column, n_tiles: Column) -> Column:
    """Return the index of the tile column containing a longitude, counted from the west."""
    return _to_tile_index((longitude + 180) / 360, n_tiles)


def tile_y(latitude: Column, n_tiles: Column) -> Column:
    """Return the index of the tile row containing a latitude, counted from the north."""
    lat_rad = radians(greatest(least(latitude, lit(MAX_LATITUDE)), lit(-MAX_LATITUDE)))
    return _to_tile_index((1 - asinh(tan(lat_rad)) / math.pi) / 2, n_tiles)


def west_edge(x: Column, n_tiles: Column) -> Column:
    """Return the longitude of a tile column's western edge."""
    return x / n_tiles * 360 - 180


def north_edge(y: Column, n_tiles: Column) -> Column:
    """Return the latitude of a tile row's northern edge. The outermost rows extend to the poles."""
    latitude = degrees(atan(sinh(math.pi * (1 - 2 * y / n_tiles))))
    return when(y == 0, 90.0).when(y == n_tiles, -90.0).otherwise(latitude)


def clip_paths(paths: str, geom_type: str, axis: int, low: str, high: str) -> str:
    """Build SQL that clips paths to the range from ``low`` to ``high``.

    Points outside the range are dropped, lines are split into the sections inside it, and rings
    are closed along its boundaries.
    """
    points = (
        f"filter(path, point -> point[{axis}] >= {low} AND point[{axis}] <= {high})"
    )
    edge_lists = f"""filter(transform({paths}, path -> {_clip_edges(axis, low, high)}),
        edges -> size(edges) > 0)"""
    split_indices = """filter(sequence(0, size(edges)),
        i -> NOT get(edges, i)[0] <=> get(edges, i - 1)[1])"""
    lines = f"""flatten(transform(array({split_indices}), cuts ->
        transform(slice(cuts, 2, size(cuts)), (stop, k) -> concat(
            array(edges[cuts[k]][0]),
            transform(slice(edges, cuts[k] + 1, stop - cuts[k]), edge -> edge[1])))))"""
    vertices = """flatten(transform(edges, (edge, i) ->
        IF(edge[1] = edges[(i + 1) % size(edges)][0], array(edge[0]), edge)))"""
    rings = f"transform({edge_lists}, edges -> concat({vertices}, array(edges[0][0])))"
    return f"""CASE {geom_type}
        WHEN 'MultiPoint' THEN filter(transform({paths}, path -> {points}), p -> size(p) > 0)
        WHEN 'MultiLineString' THEN flatten(transform({edge_lists}, edges -> {lines}))
        ELSE filter({rings}, ring -> size(ring) >= 4) END"""


def simplify_paths(paths: str, geom_type: str, cell_size: str) -> str:
    """Build SQL that drops line and ring vertices in the same grid cell as the previous vertex.

    Endpoints and point geometries are always kept. A ring that would get too short is unchanged.
    """
    cell_changed = " OR ".join(
        f"floor(point[{axis}] / ({cell_size})) != floor(get(path, i - 1)[{axis}] / ({cell_size}))"
        for axis in (LONGITUDE, LATITUDE)
    )
    simplified = (
        f"filter(path, (point, i) -> i = 0 OR i = size(path) - 1 OR {cell_changed})"
    )
    can_simplify = f"{geom_type} = 'MultiLineString' OR {geom_type} = 'Polygon' AND size(thin) >= 4"
    return f"""transform({paths}, path ->
        transform(array({simplified}), thin -> IF({can_simplify}, thin, path))[0])"""


def _clip_edges(axis: int, low: str, high: str) -> str:
    """Clip the edges of ``path`` that intersect the range, returning ``[from, to]`` pairs."""
    start = f"edge[0][{axis}]"
    end = f"edge[1][{axis}]"
    bound = f"IF(point[{axis}] < {low}, {low}, {high})"
    interpolated = f"""edge[0][{1 - axis}]
        + (edge[1][{1 - axis}] - edge[0][{1 - axis}]) * ({bound} - {start}) / ({end} - {start})"""
    intersection = (
        f"array({bound}, {interpolated})"
        if axis == LONGITUDE
        else f"array({interpolated}, {bound})"
    )
    return f"""transform(
        filter(
            transform(slice(path, 2, size(path)), (point, i) -> array(path[i], point)),
            edge -> greatest({start}, {end}) >= {low} AND least({start}, {end}) <= {high}),
        edge -> transform(edge, point ->
            IF(point[{axis}] >= {low} AND point[{axis}] <= {high}, point, {intersection})))"""


def _to_tile_index(fraction: Column, n_tiles: Column) -> Column:
    return greatest(least(floor(fraction * n_tiles), n_tiles - 1), lit(0)).cast("int")
