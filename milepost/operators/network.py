"""Graph operations on road segments: connected components and TMC code lineage.

Each location is modeled as a node that its segments link to. A location shared by many segments
therefore adds one edge per segment rather than one per pair of segments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
)

from milepost.functions.values import finite_or_null
from milepost.model import STATE_YEAR
from milepost.operators.components import connected_components
from milepost.operators.execution import materialize
from milepost.operators.joins import join_lookup
from milepost.operators.stack import SnapshotStack

_START = ["start_lat", "start_lon"]
_END = ["end_lat", "end_lon"]
_COMPONENT_KEY = ["scope", "component"]
# Location node IDs are lists of numbers, so they never start with this prefix.
_CODE_PREFIX = "#"


def network_components(stack: SnapshotStack) -> DataFrame:
    """Assign each segment in the latest snapshots to a connected component via its endpoints."""
    edges = stack.segments_of(stack.latest, _START + _END).select(
        col("snapshot_id").alias("scope"),
        _code_node().alias("a"),
        explode(
            array(_location_or_code_node(_START), _location_or_code_node(_END))
        ).alias("b"),
    )
    members, components = _group_codes_by_component(edges)
    largest = components.groupBy("scope").agg(
        expr("min(struct(-n_codes, least_code)).least_code AS main_code")
    )
    components = stack.attach(components, largest, ["scope"])
    labelled = join_lookup(members, components, _COMPONENT_KEY).withColumnRenamed(
        "scope", "snapshot_id"
    )
    return stack.with_snapshot(labelled, STATE_YEAR).selectExpr(
        *STATE_YEAR,
        "tmc",
        "least_code AS component_id",
        "n_codes AS n_segments",
        "least_code = main_code AS is_main",
    )


def segment_lineage(stack: SnapshotStack) -> DataFrame:
    """Group each state's TMC codes that have ever had the same start and end coordinates."""
    year_range = [
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    ]
    geometries = materialize(
        stack.rows_of(stack.snapshots, ["data_year"])
        .filter("tmc IS NOT NULL")
        .selectExpr("*", "data_year AS first_year", "data_year AS last_year")
        .groupBy("state", "tmc", *_START, *_END)
        .agg(*year_range)
    )
    edges = geometries.select(
        col("state").alias("scope"),
        _code_node().alias("a"),
        _location_or_code_node(_START + _END).alias("b"),
    )
    members, components = _group_codes_by_component(edges)
    lineages = join_lookup(members, components, _COMPONENT_KEY).selectExpr(
        "scope AS state", "tmc", "least_code AS lineage_id", "n_codes"
    )
    return lineages.join(
        geometries.groupBy("state", "tmc").agg(*year_range), ["state", "tmc"]
    )


def _group_codes_by_component(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each TMC code's component, and each component's minimum code and size."""
    members = (
        connected_components(edges)
        .filter(col("node").startswith(_CODE_PREFIX))
        .selectExpr(
            "scope", "component", f"substr(node, {len(_CODE_PREFIX) + 1}) AS tmc"
        )
    )
    components = members.groupBy(*_COMPONENT_KEY).agg(
        F.min("tmc").alias("least_code"), count("*").alias("n_codes")
    )
    return members, components


def _code_node() -> Column:
    return concat(lit(_CODE_PREFIX), "tmc")


def _location_or_code_node(coordinates: list[str]) -> Column:
    """Return the location's node ID, or the TMC code's if any coordinate is null or not finite."""
    # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to the same string.
    parts = [
        concat((finite_or_null(name) + 0.0).cast("string"), lit(" "))
        for name in coordinates
    ]
    return coalesce(concat(*parts), _code_node())
