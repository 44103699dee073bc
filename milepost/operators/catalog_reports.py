"""Reporting and search queries over the catalog.

A single catch-all source can account for a large share of all views, so views are always
aggregated before they are joined to sources to avoid skew.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    map_from_arrays,
    min_by,
    sort_array,
    struct,
    to_date,
    translate,
    try_element_at,
    upper,
    when,
    year,
)

from milepost.functions.json_text import is_array, get_string_members, recorded_label
from milepost.functions.names import parse_view_target
from milepost.functions.values import total, words
from milepost.model import (
    DATA_CHANGED,
    INITIAL_VERSION,
    SCHEMA_CHANGED,
    TABLE_KEY,
    UNCHANGED,
)
from milepost.operators.catalog_upkeep import deduplication_key, representative_tables
from milepost.operators.execution import materialize
from milepost.operators.inventory import column_names
from milepost.operators.joins import join_lookup

# Maximum days allowed between versions, by a source's declared update interval.
MAX_DAYS_BY_INTERVAL = {
    "DAILY": 1,
    "WEEKLY": 7,
    "MONTHLY": 31,
    "QUARTERLY": 92,
    "YEARLY": 366,
}
# Search score weights, by the field in which a keyword matches.
NAME_POINTS = 3
COLUMN_POINTS = 2
DESCRIPTION_POINTS = 1

_LABEL_COUNTS = {
    "n_initial": INITIAL_VERSION,
    "n_schema_changed": SCHEMA_CHANGED,
    "n_data_changed": DATA_CHANGED,
    "n_unchanged": UNCHANGED,
}


def reconcile_with_lake(listing: DataFrame, views: DataFrame) -> DataFrame:
    """Classify each listed or referenced table as CATALOGUED, UNCATALOGUED or DANGLING."""
    targets = (
        views.withColumns(parse_view_target("data_table"))
        .filter("table_name IS NOT NULL")
        .groupBy(*TABLE_KEY)
        .agg(
            count("*").alias("n_views"),
            count_distinct("source_id").alias("n_sources"),
            F.min("id").alias("first_view_id"),
        )
    )
    listed_tables = listing.selectExpr(*TABLE_KEY, "true AS is_listed")
    return listed_tables.join(targets, TABLE_KEY, "full").selectExpr(
        *TABLE_KEY,
        "coalesce(n_views, 0) AS n_views",
        "coalesce(n_sources, 0) AS n_sources",
        "first_view_id",
        """CASE WHEN is_listed IS NULL THEN 'DANGLING'
                WHEN first_view_id IS NULL THEN 'UNCATALOGUED' ELSE 'CATALOGUED' END AS status""",
    )


def latest_views(views: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the last updated view per source, area and period, breaking ties by highest id."""
    latest = views.groupBy(
        "source_id", "geography_version", "start_date", "end_date"
    ).agg(
        F.max(struct("last_updated", "id", "data_table")).alias("view"),
        count_distinct("data_table").alias("n_versions"),
    )
    return with_source_name(latest, sources).selectExpr(
        "view.id AS view_id",
        "source_id",
        "source_name",
        "geography_version",
        "start_date",
        "end_date",
        "view.data_table",
        "view.last_updated",
        "n_versions",
    )


def with_source_name(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``source_name``, which is null where ``source_id`` is unknown."""
    source_names = sources.selectExpr("id AS source_id", "name AS source_name")
    return join_lookup(df, source_names, ["source_id"], "left")


def max_days_for_interval(update_interval: Column | str) -> Column:
    """Return the maximum days for a free-form interval like ``monthly*``, or null if unknown."""
    normalized_interval = upper(translate(update_interval, " *", ""))
    max_days = map_from_arrays(
        lit(list(MAX_DAYS_BY_INTERVAL)), lit(list(MAX_DAYS_BY_INTERVAL.values()))
    )
    return try_element_at(max_days, normalized_interval)


def source_freshness(
    sources: DataFrame, views: DataFrame, as_of: datetime.date
) -> DataFrame:
    """Compare each source's age at the start of ``as_of`` with its declared update interval."""
    as_of_date = lit(as_of)
    prior_update = when(
        col("last_updated") < as_of_date.cast("timestamp_ntz"), col("last_updated")
    )
    update_stats = views.groupBy("source_id").agg(
        count("*").alias("n_views"), F.max(prior_update).alias("last_updated")
    )
    status_sql = """CASE WHEN last_updated IS NULL THEN 'NEVER_LOADED'
                     WHEN allowed_days IS NULL THEN 'UNSCHEDULED'
                     WHEN age_days > allowed_days THEN 'OVERDUE' ELSE 'FRESH' END"""
    return (
        sources.withColumnRenamed("id", "source_id")
        .join(update_stats, "source_id", "left")
        .select(
            "source_id",
            "name",
            expr("coalesce(n_views, 0) AS n_views"),
            "last_updated",
            datediff(as_of_date, to_date("last_updated")).alias("age_days"),
            max_days_for_interval("update_interval").alias("allowed_days"),
        )
        .withColumn("status", expr(status_sql))
    )


def find_coverage_gaps(views: DataFrame) -> DataFrame:
    """Find gaps between the date ranges covered by each source and area.

    Views are first aggregated to one row per start date, so the size of each window sort is
    bounded by the number of distinct dates.
    """
    coverage_key = ["source_id", "geography_version"]
    periods = (
        views.filter("start_date <= end_date")
        .groupBy(*coverage_key, "start_date")
        .agg(F.max("end_date").alias("end_date"))
    )
    start_date_window = Window.partitionBy(*coverage_key).orderBy("start_date")
    preceding_window = start_date_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        periods.withColumn("covered_until", F.max("end_date").over(preceding_window))
        .selectExpr(
            *coverage_key,
            "date_add(covered_until, 1) AS gap_start",
            "date_sub(start_date, 1) AS gap_end",
            "datediff(start_date, covered_until) - 1L AS n_days",
        )
        .filter("n_days > 0")
    )


def compute_change_rates(views: DataFrame) -> DataFrame:
    """Roll up label counts and change rates by source, area and year over deduplicated views."""
    dimensions = ["source_id", "geography_version", "data_year"]
    attributes = struct(
        "geography_version",
        year("start_date").alias("data_year"),
        recorded_label(col("statistics")).alias("label"),
    )
    deduped = views.groupBy(*deduplication_key()).agg(
        min_by(attributes, "id").alias("facts")
    )
    label = col("facts.label")
    conditions = {name: label == value for name, value in _LABEL_COUNTS.items()}
    conditions["n_unlabelled"] = label.isNull() | ~label.isin(*_LABEL_COUNTS.values())
    counts = deduped.groupBy(
        "source_id", "facts.geography_version", "facts.data_year"
    ).agg(*(count_if(condition).alias(name) for name, condition in conditions.items()))
    sums = [total(name).alias(name) for name in conditions]
    depth = expr("int(3 - bit_count(grouping_id())) AS depth")
    subtotals = counts.groupingSets(
        [dimensions[:n] for n in (3, 2, 1)], *dimensions
    ).agg(depth, *sums)
    # Unlike a grouping set, a global aggregate returns a row even when the catalog is empty.
    grand_total = counts.agg(lit(0).alias("depth"), *sums)
    n_changed_sql = "n_schema_changed + n_data_changed"
    return subtotals.unionByName(grand_total, allowMissingColumns=True).selectExpr(
        "depth",
        *dimensions,
        *conditions,
        f"try_divide({n_changed_sql}, {n_changed_sql} + n_unchanged) AS change_rate",
    )


def find_stale_metadata(
    sources: DataFrame, views: DataFrame, columns: DataFrame
) -> DataFrame:
    """Compare each source's documented columns with the schema of its representative table."""
    representatives = representative_tables(views).filter("table_name IS NOT NULL")
    relevant_columns = columns.join(
        representatives.select(*TABLE_KEY).distinct(), TABLE_KEY, "left_semi"
    )
    actual_columns = join_lookup(
        representatives, column_names(relevant_columns), TABLE_KEY
    )
    metadata = col("metadata")
    documented_columns = sources.filter(is_array(metadata)).select(
        col("id").alias("source_id"),
        get_string_members(metadata, "name").alias("documented"),
    )
    return (
        actual_columns.join(documented_columns, "source_id")
        .selectExpr(
            "source_id",
            *TABLE_KEY,
            "array_except(columns, documented) AS undocumented",
            "sort_array(array_except(documented, columns)) AS obsolete",
        )
        .withColumn("is_stale", expr("size(undocumented) + size(obsolete) > 0"))
    )


def search_sources(
    sources: DataFrame, views: DataFrame, columns: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Score and rank the sources whose name, description or column names contain a keyword."""
    search_terms = lit(sorted({keyword.lower() for keyword in keywords})).cast(
        "array<string>"
    )

    def explode_matches(text_column: str) -> Column:
        return explode(array_intersect(search_terms, words(text_column))).alias(
            "keyword"
        )

    source_tables = (
        views.withColumns(parse_view_target("data_table"))
        .select("source_id", *TABLE_KEY)
        .distinct()
    )
    column_keywords = (
        columns.select("column_name")
        .distinct()
        .select("*", explode_matches("column_name"))
    )
    table_keywords = join_lookup(columns, column_keywords, ["column_name"]).select(
        *TABLE_KEY, "keyword"
    )
    column_matches = table_keywords.distinct().join(source_tables, TABLE_KEY)
    all_matches = (
        column_matches.select(
            "source_id", "keyword", lit(COLUMN_POINTS).alias("points")
        )
        .distinct()
        .union(sources.select("id", explode_matches("name"), lit(NAME_POINTS)))
        .union(
            sources.select(
                "id", explode_matches("description"), lit(DESCRIPTION_POINTS)
            )
        )
    )
    scored_sources = materialize(
        all_matches.groupBy("source_id")
        .agg(
            F.sum("points").cast("int").alias("score"),
            sort_array(collect_set("keyword")).alias("matched"),
        )
        .join(sources.selectExpr("id AS source_id", "name"), "source_id")
        .select("source_id", "name", "score", "matched")
    )
    return scored_sources.withColumn("score_rank", _rank_by_score(scored_sources))


def _rank_by_score(scored_sources: DataFrame) -> Column:
    """Compute ranks from the collected score histogram, which has at most six rows per keyword."""
    histogram = dict(scored_sources.groupBy("score").count().collect())
    ranks = [
        1 + sum(n for other, n in histogram.items() if other > score)
        for score in histogram
    ]
    rank_map = map_from_arrays(lit(list(histogram)), lit(ranks)).cast(
        "map<int, bigint>"
    )
    return rank_map[col("score")]
