"""Catalog maintenance: metadata backfills, statistics updates, deduplication and deletes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    min_by,
    sort_array,
    struct,
    when,
)

from milepost.functions.json_text import (
    get_members_except,
    recorded_label,
    with_members,
)
from milepost.functions.names import parse_view_target
from milepost.functions.values import finite_or_null, total
from milepost.model import LABEL_MEMBER, SNAPSHOT_KEY, TABLE_KEY
from milepost.operators.describe import simplified_schema_json, build_simplified_schemas
from milepost.operators.joins import join_lookup
from milepost.operators.row_changes import classify_versions
from milepost.operators.stack import SNAPSHOT_ID_KEY, SnapshotStack

MEASURES = ["n_rows", "n_segments", "total_miles"]


def representative_tables(views: DataFrame) -> DataFrame:
    """Return the table referenced by each source's lexicographically greatest ``data_table``.

    This is the latest snapshot of the state that sorts last, not the latest overall. The choice
    only has to be deterministic, because all snapshots of a source should share a schema.
    """
    max_tables = views.groupBy("source_id").agg(F.max("data_table").alias("data_table"))
    return max_tables.withColumns(parse_view_target("data_table")).drop("data_table")


def backfill_source_metadata(
    sources: DataFrame, views: DataFrame, columns: DataFrame, schema_name: str
) -> DataFrame:
    """Backfill missing source metadata with the column list of the representative table.

    Only representative tables in ``schema_name`` are used. This filter is applied after the table
    is selected, so a source never falls back to another of its views. Returns all sources, with
    their representative table and an ``is_filled`` flag.
    """
    schemas = build_simplified_schemas(
        columns.filter(col("table_schema") == schema_name)
    )
    representatives = join_lookup(
        representative_tables(views), schemas, TABLE_KEY, "left"
    )
    candidate_metadata = representatives.select(
        col("source_id").alias("id"),
        *TABLE_KEY,
        simplified_schema_json().alias("offered"),
    )
    return (
        sources.join(candidate_metadata, "id", "left")
        .withColumn("is_filled", expr("metadata IS NULL AND offered IS NOT NULL"))
        .withColumn("metadata", coalesce("metadata", "offered"))
        .drop("offered")
    )


def delete_sources(
    sources: DataFrame, views: DataFrame, delete_requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the sources and views that remain after a cascading delete of the requested sources.

    Requests for unknown ids are ignored, even if there are views that reference those ids.
    """
    requested_ids = delete_requests.selectExpr("source_id AS id").distinct()
    deleted_ids = sources.join(requested_ids, "id", "left_semi").selectExpr(
        "id AS source_id"
    )
    return (
        sources.join(requested_ids, "id", "left_anti"),
        join_lookup(views, deleted_ids, ["source_id"], "left_anti").select(
            *views.columns
        ),
    )


def deduplication_key() -> list[Column | str]:
    """Return the key shared by views from reruns of a load. Views without a table stay distinct."""
    return [
        "source_id",
        "data_table",
        expr("IF(data_table IS NULL, id, NULL) AS lone_id"),
    ]


def dedupe_views(views: DataFrame) -> DataFrame:
    """Deduplicate views by source and ``data_table``, keeping the lowest id.

    ``n_dropped`` counts the removed duplicates, and ``is_conflicting`` flags whether any of them
    differed from the retained view.
    """
    attributes = struct(*views.drop("id", "source_id", "data_table").columns)
    deduped = views.groupBy(*deduplication_key()).agg(
        F.min("id").alias("id"),
        min_by(attributes, "id").alias("kept"),
        (count("*") - 1).alias("n_dropped"),
        (F.min(attributes) != F.max(attributes)).alias("is_conflicting"),
    )
    return deduped.select("*", "kept.*").select(
        *views.columns, "n_dropped", "is_conflicting"
    )


def compute_view_statistics(views: DataFrame, stack: SnapshotStack) -> DataFrame:
    """Recompute ``statistics`` for the views that reference a snapshot in the stack.

    ``MEASURES`` overwrite existing JSON members of the same name. Other members are preserved and
    listed in ``kept_members``. Each snapshot is aggregated once, however many views reference it.
    """
    snapshot_views = _join_views_to_snapshots(views, stack)
    snapshot_stats = (
        stack.rows_of(snapshot_views.select(*SNAPSHOT_KEY, "snapshot_id").distinct())
        .groupBy("tmc", "snapshot_id")
        .agg(
            count("*").alias("n_rows"), F.min(stack.sort_key(["miles"])).alias("least")
        )
        .groupBy("snapshot_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("tmc").alias("n_segments"),
            total(when(isnotnull("tmc"), finite_or_null("least.miles"))).alias(
                "total_miles"
            ),
        )
    )
    existing_stats = col("statistics")
    preserved_names = get_members_except(existing_stats, MEASURES)["name"]
    return (
        stack.attach(snapshot_views, snapshot_stats, SNAPSHOT_ID_KEY, "left")
        .fillna(0, MEASURES)
        .select(
            "id",
            *MEASURES,
            sort_array(array_distinct(preserved_names)).alias("kept_members"),
            with_members(existing_stats, {name: col(name) for name in MEASURES}).alias(
                "statistics"
            ),
        )
    )


def check_labels(views: DataFrame, stack: SnapshotStack) -> DataFrame:
    """Return the recorded and recomputed labels for each view of the stack's snapshots.

    ``statistics`` contains the view's statistics updated with the recomputed label.
    """
    snapshot_views = _join_views_to_snapshots(views, stack)
    referenced_snapshots = stack.attach(
        stack.snapshots,
        snapshot_views.select("snapshot_id").distinct(),
        SNAPSHOT_ID_KEY,
    )
    labels = classify_versions(stack, referenced_snapshots).select(
        "snapshot_id", "label"
    )
    existing_stats = col("statistics")
    return stack.attach(snapshot_views, labels, SNAPSHOT_ID_KEY).select(
        "id",
        "data_table",
        recorded_label(existing_stats).alias("recorded_label"),
        "label",
        with_members(existing_stats, {LABEL_MEMBER: col("label")}).alias("statistics"),
    )


def summarize_sources(sources: DataFrame, views: DataFrame) -> DataFrame:
    """Aggregate views per source and merge the results into the source's ``statistics``.

    Views without a valid date range are counted but do not extend the source's date range.
    """
    is_valid_range = "start_date <= end_date"
    source_stats = views.groupBy(col("source_id").alias("id")).agg(
        count("*").alias("n_views"),
        count_distinct("geography_version").alias("n_areas"),
        expr(f"min(IF({is_valid_range}, start_date, NULL)) AS start_date"),
        expr(f"max(IF({is_valid_range}, end_date, NULL)) AS end_date"),
        F.max("last_updated").alias("last_updated"),
    )
    stat_columns = source_stats.drop("id").columns
    merged_stats = with_members(
        col("statistics"), {name: col(name) for name in stat_columns}
    )
    summaries = sources.join(source_stats, "id", "left").fillna(
        0, ["n_views", "n_areas"]
    )
    return summaries.select("id", *stat_columns, merged_stats.alias("statistics"))


def _join_views_to_snapshots(views: DataFrame, stack: SnapshotStack) -> DataFrame:
    targets = views.select("id", "statistics", "data_table").withColumns(
        parse_view_target("data_table")
    )
    snapshots = stack.snapshots.select(*SNAPSHOT_KEY, "snapshot_id")
    return stack.attach(
        targets.withColumnRenamed("table_schema", "state"), snapshots, SNAPSHOT_KEY
    )
