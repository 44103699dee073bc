"""Jobs that bootstrap and maintain the stored catalog.

Every job is atomic and idempotent: it updates the catalog in a single commit, and rerunning it
changes no values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from milepost.functions.geojson import GEOJSON_TYPES
from milepost.model import (
    DESCRIPTORS_TABLE,
    GEOJSON_SCHEMAS_TABLE,
    REMOVALS_TABLE,
    SOURCES_TABLE,
    TABLE_KEY,
    VIEWS_TABLE,
)
from milepost.operators import catalog_upkeep
from milepost.operators.execution import materialize, union_all
from milepost.operators.joins import join_lookup
from milepost.operators.registration import apply_corrections
from milepost.sources.catalog import Catalog
from milepost.sources.store import Change

__all__ = [
    "backfill_source_metadata",
    "catalog_bootstrap",
    "correct_view_labels",
    "dedupe_views",
    "delete_sources",
    "delete_sources_cascade",
    "register_sources",
    "update_source_statistics",
    "update_view_statistics",
    "upsert_sources",
]

# A source's representative table is in its alphabetically last state, so that state's schema
# backfills the most column lists.
DEFAULT_SCHEMA_NAME = "zy"


def catalog_bootstrap(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Create the three catalog tables from the lake and return a summary of each.

    The setup runs twice to verify that it is idempotent. ``n_rejected`` counts views without a
    source, schemas with an unknown GeoJSON type, and sources whose name already exists.
    """
    catalog = Catalog(spark, data_dir, catalog_dir)
    for _ in range(2):
        with catalog.store.commit() as change:
            rejected_by_table = set_up(catalog, change)
    if change.n_written.total():
        raise RuntimeError(
            f"The lake changed during the setup: {dict(change.n_written)} more rows"
        )

    def summarize_table(table: str) -> DataFrame:
        stored = catalog.store.read(table)
        flags = stored.selectExpr("true AS is_stored").union(
            rejected_by_table[table].selectExpr("false")
        )
        return flags.select(
            lit(table).alias("catalog_table"),
            lit(stored.columns).alias("column_names"),
            expr("count_if(is_stored) AS n_rows"),
            expr("count_if(NOT is_stored) AS n_rejected"),
        )

    return union_all(map(summarize_table, rejected_by_table))


def set_up(catalog: Catalog, change: Change) -> dict[str, DataFrame]:
    """Insert the lake's catalog rows that have new keys, and return the rejected rows by table."""
    existing_sources = (
        catalog.sources
        if catalog.store.has(SOURCES_TABLE)
        else catalog.sources.limit(0)
    )
    sources = catalog.not_yet_stored(SOURCES_TABLE, "id")
    valid_sources = sources.join(existing_sources, "name", "left_anti").select(
        *sources.columns
    )
    source_ids = existing_sources.union(
        change.append(SOURCES_TABLE, valid_sources)
    ).selectExpr("id AS source_id")

    views = catalog.not_yet_stored(VIEWS_TABLE, "id")
    unmatched_ids = (
        views.select("source_id").distinct().join(source_ids, "source_id", "left_anti")
    )
    flagged_views = join_lookup(
        views, unmatched_ids.selectExpr("*", "true AS is_orphan"), ["source_id"], "left"
    )
    change.append(
        VIEWS_TABLE, flagged_views.filter("is_orphan IS NULL").select(*views.columns)
    )

    schemas = catalog.not_yet_stored(GEOJSON_SCHEMAS_TABLE, "geojson_type")
    is_known_type = col("geojson_type").isin(GEOJSON_TYPES)
    change.append(GEOJSON_SCHEMAS_TABLE, schemas.filter(is_known_type))
    return {
        SOURCES_TABLE: sources.join(existing_sources, "name", "left_semi"),
        VIEWS_TABLE: flagged_views.filter("is_orphan").select(*views.columns),
        GEOJSON_SCHEMAS_TABLE: schemas.filter(~is_known_type),
    }


def register_sources(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Register new sources from their descriptors, leaving existing sources unchanged.

    The first descriptor for each new name is used, and ids are assigned in submission order.
    Descriptors without a name go to ``rejected_descriptors``. Returns all sources with ``is_new``.
    """
    catalog = Catalog(spark, data_dir, catalog_dir)
    existing = catalog.sources
    descriptors = catalog.lake.read(DESCRIPTORS_TABLE)
    with catalog.store.commit() as change:
        catalog.reject_nameless(change, descriptors)
        inserted = catalog.register(change, descriptors)
    return existing.selectExpr("*", "false AS is_new").union(
        inserted.selectExpr(*existing.columns, "true")
    )


def upsert_sources(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Upsert sources from the latest descriptor for each name, applying any corrections.

    Sources keep their id, statistics and metadata. Returns all sources with the ``action`` taken:
    INSERTED, UPDATED or KEPT.
    """
    catalog = Catalog(spark, data_dir, catalog_dir)
    descriptors = catalog.lake.read(DESCRIPTORS_TABLE)
    corrected = materialize(apply_corrections(catalog.sources, descriptors))
    new_sources = corrected.filter("id IS NULL").drop("id")
    inserted = catalog.with_new_ids(SOURCES_TABLE, new_sources, ["descriptor_id"])
    sources = (
        corrected.filter("id IS NOT NULL").unionByName(inserted).drop("descriptor_id")
    )
    with catalog.store.commit() as change:
        catalog.reject_nameless(change, descriptors)
        catalog.replace(change, SOURCES_TABLE, sources)
    return sources


def backfill_source_metadata(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    schema_name: str = DEFAULT_SCHEMA_NAME,
) -> DataFrame:
    """Backfill missing column lists from each source's representative table in ``schema_name``.

    Existing metadata, including a JSON ``null``, is never overwritten. Returns every source
    with its representative table and ``is_filled``.
    """
    catalog = Catalog(spark, data_dir, catalog_dir)
    with catalog.store.commit() as change:
        sources = backfill(catalog, change, schema_name)
    return sources.select("id", "name", *TABLE_KEY, "is_filled", "metadata")


def backfill(
    catalog: Catalog, change: Change, schema_name: str, columns: DataFrame | None = None
) -> DataFrame:
    """Write the backfilled sources as part of ``change`` and return them with ``is_filled``."""
    columns = catalog.lake.live_columns() if columns is None else columns
    sources = catalog_upkeep.backfill_source_metadata(
        catalog.sources, catalog.views, columns, schema_name
    )
    sources = materialize(sources)
    catalog.replace(change, SOURCES_TABLE, sources)
    return sources


def delete_sources(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    ids: Sequence[int] | None = None,
) -> DataFrame:
    """Delete sources and their views by ``ids``, defaulting to the lake's removal requests.

    Returns the deleted sources, each with its number of deleted views.
    """
    catalog = Catalog(spark, data_dir, catalog_dir)
    sources, views = catalog.sources, catalog.views
    if ids is None:
        _delete(catalog, catalog.lake.read(REMOVALS_TABLE))
    else:
        _delete(
            catalog,
            spark.createDataFrame(
                [(source_id,) for source_id in ids], "source_id bigint"
            ),
        )

    view_counts = views.groupBy(col("source_id").alias("id")).agg(
        count("*").alias("n_views")
    )
    deleted = sources.select("id", "name").join(catalog.sources, "id", "left_anti")
    return deleted.join(view_counts, "id", "left").fillna(0, ["n_views"])


def delete_sources_cascade(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Delete the requested sources and their views, and return the remaining records.

    Deleted ids are tracked so that an old request cannot delete a new source and a later
    bootstrap does not restore the rows.
    """
    catalog = Catalog(spark, data_dir, catalog_dir)
    _delete(catalog, catalog.lake.read(REMOVALS_TABLE))
    sources = catalog.sources.selectExpr(
        "'source' AS record_kind", "id", "id AS source_id", "name AS title"
    )
    return sources.union(
        catalog.views.selectExpr("'view'", "id", "source_id", "data_table")
    )


def _delete(catalog: Catalog, removals: DataFrame) -> None:
    sources, views = catalog_upkeep.delete_sources(
        catalog.sources, catalog.views, removals
    )
    with catalog.store.commit() as change:
        catalog.keep_only(change, SOURCES_TABLE, sources)
        catalog.keep_only(change, VIEWS_TABLE, views)


def dedupe_views(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Remove duplicate views created by repeated loads, keeping the first of each.

    Returns the remaining views with their duplicate counts and whether any duplicates conflicted.
    """
    catalog = Catalog(spark, data_dir, catalog_dir)
    deduped_views = materialize(catalog_upkeep.dedupe_views(catalog.views))
    with catalog.store.commit() as change:
        catalog.keep_only(change, VIEWS_TABLE, deduped_views)
    return deduped_views.select(
        "id", "source_id", "data_table", "n_dropped", "is_conflicting"
    )


def update_view_statistics(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Compute metrics for the catalogued downloads and merge them into their views' statistics.

    Other statistics fields, other columns and other views are unchanged. Returns the updated
    views with their metrics.
    """
    catalog = Catalog(spark, data_dir, catalog_dir)
    view_stats = materialize(
        catalog_upkeep.compute_view_statistics(catalog.views, catalog.lake.downloads())
    )
    with catalog.store.commit() as change:
        change.replace(
            VIEWS_TABLE,
            catalog.updated(VIEWS_TABLE, view_stats.select("id", "statistics")),
        )
    return view_stats


def correct_view_labels(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Recompute the label of every road snapshot view and correct any mismatches.

    A label becomes stale when an older snapshot arrives late, and manually entered labels were
    never validated. Returns all checked views with both labels and ``is_corrected``.
    """
    catalog = Catalog(spark, data_dir, catalog_dir)
    stacks = catalog.lake.stacks(with_columns=True)
    label_checks = union_all(
        catalog_upkeep.check_labels(catalog.views, stack) for stack in stacks
    )
    checked_views = materialize(
        label_checks.withColumn("is_corrected", expr("NOT recorded_label <=> label"))
    )
    corrections = checked_views.filter("is_corrected").select("id", "statistics")
    with catalog.store.commit() as change:
        change.replace(VIEWS_TABLE, catalog.updated(VIEWS_TABLE, corrections))
    return checked_views.drop("statistics")


def update_source_statistics(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Aggregate each source's views into its statistics, which are empty after registration.

    Other statistics fields are preserved. Returns every source's id with its metrics.
    """
    catalog = Catalog(spark, data_dir, catalog_dir)
    summaries = materialize(
        catalog_upkeep.summarize_sources(catalog.sources, catalog.views)
    )
    with catalog.store.commit() as change:
        change.replace(
            SOURCES_TABLE,
            catalog.updated(SOURCES_TABLE, summaries.select("id", "statistics")),
        )
    return summaries
