"""Validate and load the GeoJSON map layers."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import shapes
from milepost.sources.lake import Lake
from milepost.sources.store import TableStore

__all__ = [
    "flatten_features",
    "geojson_bounds",
    "geometry_quality_audit",
    "shape_reconciliation",
    "validate_geojson",
]

FEATURES = "segment_features"


def validate_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each GeoJSON value's structure against its declared type, with failure reasons.

    Like the schemas, this ignores extra members, ring closure and coordinate ranges.
    """
    validated_df = shapes.validate_geojson(Lake(spark, data_dir).shapes())
    return validated_df.select("shape_id", "geojson_type", "is_valid", "reason")


def geojson_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box of every valid GeoJSON value, regardless of nesting depth."""
    return shapes.compute_shape_bounds(Lake(spark, data_dir).shapes()).drop(
        "state", "data_year", "tmc"
    )


def geometry_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find geometry quality issues that schema validation does not catch.

    The issue codes are OPEN_RING, OFF_GLOBE, REPEATED_POSITION, OUTSIDE_BBOX and EMPTY.
    """
    return shapes.audit_geometries(Lake(spark, data_dir).shapes())


def flatten_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the valid features and feature collections into a typed table, one row per feature."""
    features_df = shapes.flatten_features(Lake(spark, data_dir).shapes())
    return TableStore(spark, output_dir).publish(FEATURES, features_df)


def shape_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each map layer with the latest download: AGREES, DIFFERS, NO_SHAPE or NO_SEGMENT."""
    lake = Lake(spark, data_dir)
    return shapes.reconcile_shapes(lake.shapes(), lake.downloads())
