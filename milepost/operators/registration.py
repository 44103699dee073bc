"""Register dataset descriptors as catalog sources. Names are matched exactly."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

# Source columns supplied by a descriptor. Statistics and metadata are computed, never submitted.
DETAIL_COLUMNS = ["update_interval", "category", "description"]
_NULL_STATISTICS_AND_METADATA = [
    "string(NULL) AS statistics",
    "string(NULL) AS metadata",
]


def find_unnamed_descriptors(descriptors: DataFrame) -> DataFrame:
    """Return the distinct descriptors that cannot be registered because their name is null."""
    return descriptors.filter("name IS NULL").distinct()


def build_new_sources(sources: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Build a source, without an ID, from the first descriptor for each unregistered name."""
    first_descriptors = _deduplicate_by_name(descriptors, min_by)
    return first_descriptors.join(sources, "name", "left_anti").selectExpr(
        "*", *_NULL_STATISTICS_AND_METADATA
    )


def apply_corrections(sources: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Upsert the latest descriptor for each name and return all sources with the ``action`` taken.

    Inserted sources have no ID yet. Existing sources keep their ID, statistics and metadata.
    """
    details = f"struct({', '.join(DETAIL_COLUMNS)})"
    existing = sources.selectExpr("*", f"{details} AS stored")
    updates = _deduplicate_by_name(descriptors, max_by).selectExpr(
        "name", "descriptor_id", f"{details} AS wanted"
    )
    return existing.join(updates, "name", "full").selectExpr(
        "id",
        "name",
        *(f"coalesce(wanted, stored).{name} AS {name}" for name in DETAIL_COLUMNS),
        "statistics",
        "metadata",
        """CASE WHEN id IS NULL THEN 'INSERTED' WHEN wanted != stored THEN 'UPDATED' ELSE 'KEPT' END
           AS action""",
        "descriptor_id",
    )


def _deduplicate_by_name(
    descriptors: DataFrame, aggregate: Callable[..., Column]
) -> DataFrame:
    selected = aggregate(struct("descriptor_id", *DETAIL_COLUMNS), "descriptor_id")
    named_descriptors = descriptors.filter("name IS NOT NULL")
    return (
        named_descriptors.groupBy("name")
        .agg(selected.alias("chosen"))
        .select("name", "chosen.*")
    )
