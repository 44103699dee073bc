"""Exports for external consumers: CSV, Parquet and GeoJSON downloads, and web map tiles.

Each run writes a new folder and then commits it as the current export, so downloads in progress
are not interrupted. ``TableStore(spark, output_dir).folders(name)`` returns the current location.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, from_json, lit

from milepost.model import SHAPES, SHAPES_SOURCE, STATE_YEAR
from milepost.operators import shapes, tiling
from milepost.operators.execution import materialize
from milepost.operators.view_records import build_layer_view_records
from milepost.sources import exports
from milepost.sources.catalog import Catalog
from milepost.sources.folder_writer import write_snapshot_folders
from milepost.sources.lake import Lake
from milepost.sources.store import Change, TableStore

__all__ = [
    "export_segment_features",
    "export_snapshot_csv",
    "export_snapshot_folders",
    "publish_map_tiles",
]

CSV_EXPORT = "segments_csv"
FOLDER_EXPORT = "snapshot_folders"
FEATURE_EXPORT = "segments_geojson"
TILE_EXPORT = "map_tiles"
UNDRAWN_SHAPES = "undrawn_shapes"

log = logging.getLogger(__name__)


def export_snapshot_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the latest downloads as CSV partitioned by state and year.

    Returns the rows read back from the exported files.
    """
    stack = Lake(spark, data_dir).downloads()
    rows = stack.rows_of(stack.latest, ["data_year"]).select(
        *STATE_YEAR, *stack.content
    )
    with TableStore(spark, output_dir).commit() as change:
        folder = change.replace_folder(CSV_EXPORT)
        exports.write_csv(rows, folder, STATE_YEAR)
    log.info("CSV files are in %s", folder)
    return exports.read_csv(spark, folder, rows.schema).select(*rows.columns)


def export_snapshot_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each download as a Parquet folder ``<state>/<table_name>`` with its own schema.

    Returns the written files with their row counts.
    """
    lake = Lake(spark, data_dir)
    with TableStore(spark, output_dir).commit() as change:
        root = change.replace_folder(FOLDER_EXPORT)
        written_files = write_snapshot_folders(
            [lake.downloads()], lake.live_columns(), root
        )
    log.info("Snapshot folders are in %s", root)
    return written_files


def export_segment_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the latest segments as GeoJSON, one Feature per line, partitioned by state and year.

    The written files are validated before they replace the previous export. Returns each feature
    with its parsed values.
    """
    stack = Lake(spark, data_dir).downloads()
    segments = stack.latest_segments(shapes.END_POINTS + shapes.FEATURE_PROPERTIES)
    features = segments.select(shapes.segment_feature().alias("geojson"), *STATE_YEAR)
    with TableStore(spark, output_dir).commit() as change:
        folder = change.replace_folder(FEATURE_EXPORT)
        exports.write_lines(features, folder, STATE_YEAR)
        written_features = exports.read_lines(spark, folder, features.schema)
        validation_results = shapes.validate_geojson(
            written_features.withColumn("geojson_type", lit("Feature"))
        )
        if n_invalid := validation_results.filter("NOT is_valid").count():
            raise ValueError(f"{n_invalid} features in {folder} are not valid GeoJSON")
    log.info("GeoJSON files are in %s", folder)

    properties_schema = segments.select(
        *shapes.FEATURE_PROPERTIES
    ).schema.simpleString()
    geometry_schema = "struct<coordinates: array<array<double>>>"
    feature_schema = (
        f"id string, properties {properties_schema}, geometry {geometry_schema}"
    )
    return written_features.withColumn(
        "parsed", from_json("geojson", feature_schema)
    ).selectExpr(
        *STATE_YEAR,
        "parsed.id AS tmc",
        "parsed.geometry.coordinates",
        "parsed.properties.*",
        "geojson AS feature",
    )


def publish_map_tiles(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    zooms: Sequence[int] = (3, 5, 7),
    base_url: str | None = None,
    resolution: int = tiling.RESOLUTION,
) -> DataFrame:
    """Split each map layer into z/x/y GeoJSON tiles and record the tile URL in its view.

    Each tile is one FeatureCollection. Tiles are written under ``catalog_dir`` in the same commit
    as ``tiles_url``. ``base_url`` is the URL that folder is served from. Lines are simplified to
    ``resolution`` steps across a tile (0 disables simplification); no features are dropped. A view
    is created for any layer without one. Returns one row per tile with its size, its view id and
    the layer's URL template.
    """
    catalog = Catalog(spark, data_dir, catalog_dir)
    geometry_parts = materialize(tiling.extract_drawable_pieces(catalog.lake.shapes()))
    features = tiling.clip_to_tiles(
        geometry_parts.filter("is_on_globe"), zooms, resolution
    )

    with catalog.store.commit() as change:
        root = change.replace_folder(TILE_EXPORT)
        tile_sizes = exports.write_feature_collections(
            features, root, [*STATE_YEAR, *tiling.TILE_KEY]
        )
        if base_url is not None:
            root = base_url.rstrip("/") + root.removeprefix(catalog.store.location)
        views = _update_view_tile_urls(
            catalog, change, tile_sizes.select(*STATE_YEAR).distinct(), root
        )
        change.replace(
            UNDRAWN_SHAPES,
            tiling.find_undrawn_shapes(catalog.lake.read(SHAPES), geometry_parts),
        )
    if n_undrawn := change.n_written[UNDRAWN_SHAPES]:
        log.warning(
            "%d shapes are not drawn in full; see %s", n_undrawn, UNDRAWN_SHAPES
        )
    return tile_sizes.join(
        views.selectExpr(*STATE_YEAR, "id AS view_id", "tiles_url"), STATE_YEAR
    )


def _update_view_tile_urls(
    catalog: Catalog, change: Change, layers: DataFrame, root: str
) -> DataFrame:
    """Upsert each layer's ``tiles_url`` and return the layers with their URL and view ``id``."""
    url_template = concat_ws("/", lit(root), *STATE_YEAR, lit("{z}/{x}/{y}.geojson"))
    layers = layers.withColumn("tiles_url", url_template)
    source_id = catalog.source_id(SHAPES_SOURCE)
    if source_id is None:
        log.error("No view points at the tiles: %s is not registered", SHAPES_SOURCE)
        return layers.selectExpr("*", "bigint(NULL) AS id")
    return catalog.upsert_views(change, build_layer_view_records(layers, source_id))
