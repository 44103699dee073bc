"""Data quality checks and profiling jobs for the lake."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from milepost.model import (
    DESCRIPTORS_TABLE,
    GEOJSON_SCHEMAS_TABLE,
    IDENTIFICATION,
    READINGS_TABLE,
    REMOVALS_TABLE,
    SHAPES,
    SNAPSHOT_KEY,
    SOURCES_TABLE,
    TABLE_KEY,
    VIEWS_TABLE,
)
from milepost.operators import constraints, key_discovery, profiling
from milepost.operators.constraints import ForeignKey, NotNull, Rule, Unique
from milepost.operators.execution import union_all
from milepost.operators.row_validation import find_invalid_rows
from milepost.sources import files
from milepost.sources.catalog import Catalog
from milepost.sources.lake import Lake
from milepost.sources.store import TableStore

__all__ = [
    "candidate_keys",
    "column_distribution_drift",
    "column_profiles",
    "constraint_violations",
    "cross_state_segments",
    "snapshot_volume_anomalies",
    "travel_time_coverage",
    "validate_rows_against_schema",
]

QUARANTINED_ROWS = "quarantined_rows"
CATALOG_RULES = (
    Unique("source_pk", [SOURCES_TABLE], ["id"]),
    Unique("view_pk", [VIEWS_TABLE], ["id"]),
    Unique("name_unique", [SOURCES_TABLE], ["name"]),
    NotNull("id_not_null", [SOURCES_TABLE, VIEWS_TABLE], "id"),
    NotNull("name_not_null", [SOURCES_TABLE], "name"),
    NotNull("view_source_not_null", [VIEWS_TABLE], "source_id"),
    ForeignKey("view_source_fk", VIEWS_TABLE, "source_id", SOURCES_TABLE, "id"),
)
LAKE_RULES = (
    Unique("source_pk", [SOURCES_TABLE], ["id"]),
    Unique("view_pk", [VIEWS_TABLE], ["id"]),
    Unique("name_unique", [SOURCES_TABLE, DESCRIPTORS_TABLE], ["name"]),
    Unique("segment_unique", [IDENTIFICATION.name], [*TABLE_KEY, "tmc"]),
    NotNull("name_not_null", [SOURCES_TABLE, DESCRIPTORS_TABLE], "name"),
    NotNull("segment_not_null", [IDENTIFICATION.name], "tmc", report_by=TABLE_KEY),
    ForeignKey("view_source_fk", VIEWS_TABLE, "source_id", SOURCES_TABLE, "id"),
    ForeignKey("removal_source_fk", REMOVALS_TABLE, "source_id", SOURCES_TABLE, "id"),
    ForeignKey(
        "geojson_type_check",
        SHAPES,
        "geojson_type",
        GEOJSON_SCHEMAS_TABLE,
        "geojson_type",
    ),
)


def constraint_violations(
    spark: SparkSession,
    data_dir: str,
    rules: str | Sequence[Rule] = LAKE_RULES,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Find rows that violate uniqueness, not-null, foreign-key or allowed-value constraints.

    ``rules`` is a list of rules or the path to a JSON file that defines them. If ``catalog_dir``
    is given, the tables stored there are checked instead of their lake counterparts.
    """
    if isinstance(rules, str):
        rules = [
            constraints.rule_from_settings(r)
            for r in json.loads(files.read_text(spark, rules))
        ]
    catalog = Catalog.existing(spark, data_dir, catalog_dir)
    return constraints.constraint_violations(catalog.read, rules)


def validate_rows_against_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every download against the first schema published for its state and year.

    Invalid rows are written to ``quarantined_rows`` with all their violations. Returns row counts
    by snapshot, column and rule (``required``, ``length`` or ``range``).
    """
    lake = Lake(spark, data_dir)
    invalid_rows = find_invalid_rows(
        lake.downloads(with_columns=True), lake.live_columns()
    )
    quarantined = TableStore(spark, output_dir).publish(QUARANTINED_ROWS, invalid_rows)
    violations = quarantined.selectExpr(*SNAPSHOT_KEY, "inline(violations)")
    return violations.groupBy(*violations.columns).agg(count("*").alias("n_rows"))


def column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every download: null count, exact distinct count, min and max."""
    return profiling.column_profiles(Lake(spark, data_dir).downloads(with_columns=True))


def snapshot_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag road snapshots as EMPTY, SHRUNK or SWOLLEN relative to their chain's typical size."""
    return union_all(
        map(profiling.detect_volume_anomalies, Lake(spark, data_dir).stacks())
    )


def column_distribution_drift(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("miles", "lanes", "aadt"),
) -> DataFrame:
    """Measure distribution drift in numeric columns between downloads, to detect unit changes."""
    return profiling.compute_distribution_drift(
        Lake(spark, data_dir).downloads(), columns
    )


def cross_state_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments that appear in multiple states, which a national table would double-count."""
    return profiling.cross_state_segments(Lake(spark, data_dir).downloads())


def travel_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the downloads contain every code in the readings, and measure reading coverage."""
    lake = Lake(spark, data_dir)
    return profiling.compute_reading_coverage(
        lake.downloads(), lake.read(READINGS_TABLE)
    )


def candidate_keys(spark: SparkSession, data_dir: str, max_width: int = 3) -> DataFrame:
    """Discover candidate keys for each latest download, since downloads do not declare a key."""
    stack = Lake(spark, data_dir).downloads(with_columns=True)
    return key_discovery.candidate_keys(stack, stack.latest, max_width)
