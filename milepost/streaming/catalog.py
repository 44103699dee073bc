"""Streaming jobs that incrementally update the catalog and its table descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    expr,
    struct,
    to_date,
)

from milepost.functions.json_text import recorded_label
from milepost.model import (
    CHANGE_LABELS,
    COLUMNS_TABLE,
    DATA_CHANGED,
    DESCRIPTORS_TABLE,
    SCHEMA_CHANGED,
    TABLE_KEY,
    VIEWS_TABLE,
)
from milepost.operators.catalog_reports import with_source_name
from milepost.operators.execution import materialize_with_count
from milepost.operators.inventory import collect_column_definitions, live_columns
from milepost.operators.joins import join_lookup
from milepost.operators.registration import DETAIL_COLUMNS
from milepost.sources.catalog import Catalog
from milepost.sources.lake import Lake
from milepost.sources.store import Change, TableStore
from milepost.streaming.runner import (
    DEFAULT_BATCHES,
    KeyedTable,
    read_stream,
    run_available_batches,
)

__all__ = ["stream_change_alerts", "stream_register_sources", "stream_table_columns"]

REQUESTS = "registration_requests"
DIGEST = "change_digest"
DESCRIPTIONS = "table_descriptions"
_ALERT_DAY_KEY = ["source_id", "alert_date"]
_LAST_ALERTED_VERSION_KEY = "alerts:version"


def stream_register_sources(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Register datasets from a stream of descriptors, assigning each new name a stable ID.

    A name is registered by the first micro-batch that contains it. Returns all sources with the
    request count for their name and, for new sources, the descriptor they were created from.
    """
    catalog = Catalog(spark, data_dir, catalog_dir)

    def register_batch(transaction: Change, descriptors: DataFrame) -> None:
        catalog.reject_nameless(transaction, descriptors)
        new_sources = catalog.register(transaction, descriptors)
        requests = descriptors.filter("name IS NOT NULL").select(
            "name", "descriptor_id"
        )
        granted_requests = new_sources.selectExpr(
            "name", "descriptor_id", "true AS is_granted"
        )
        transaction.append(
            REQUESTS, granted_requests.union(requests.selectExpr("*", "false"))
        )

    descriptor_stream = read_stream(
        catalog.lake, DESCRIPTORS_TABLE, catalog.store, n_batches
    )
    run_available_batches(
        "register_sources", descriptor_stream, catalog.store, register_batch
    )

    all_requests = catalog.store.read(REQUESTS)
    request_stats = all_requests.groupBy("name").agg(
        count_distinct("descriptor_id").alias("n_requests"),
        expr("min(IF(is_granted, descriptor_id, NULL)) AS descriptor_id"),
    )
    return catalog.sources.join(request_stats, "name", "left").selectExpr(
        "id",
        "name",
        "descriptor_id IS NOT NULL AS is_new",
        "coalesce(n_requests, 0) AS n_requests",
        "descriptor_id",
        *DETAIL_COLUMNS,
    )


def stream_change_alerts(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain a daily per-source digest of views that record a schema or data change.

    Reads views from the catalog if a job has stored any there, and otherwise from the lake.
    Duplicate views from a rerun load produce a single alert, however late they arrive.
    """
    catalog = Catalog(spark, data_dir, catalog_dir)
    digest = KeyedTable(catalog.store, DIGEST, _ALERT_DAY_KEY)
    if catalog.store.has(VIEWS_TABLE):
        _update_digest_from_commits(catalog.store, digest)
    else:
        view_stream = read_stream(catalog.lake, VIEWS_TABLE, catalog.store, n_batches)
        run_available_batches(
            "change_alerts",
            _build_daily_digest(_extract_changes(view_stream)),
            catalog.store,
            digest.merge,
        )
    return with_source_name(digest.read(), catalog.sources).select(
        *_ALERT_DAY_KEY,
        "source_name",
        "n_schema_changed",
        "n_data_changed",
        "data_tables",
    )


def _update_digest_from_commits(store: TableStore, digest: KeyedTable) -> None:
    """Recompute and upsert the digest rows affected by views committed since the last call.

    Uses the commit log because a file stream would also pick up files from uncommitted loads.
    """
    new_changes = _extract_changes(
        store.read_since(VIEWS_TABLE, store.note(_LAST_ALERTED_VERSION_KEY, 0))
    )
    affected_keys, n_keys = materialize_with_count(
        new_changes.select(*_ALERT_DAY_KEY).distinct()
    )
    if n_keys or not digest.exists:
        affected_changes = join_lookup(
            _extract_changes(store.read(VIEWS_TABLE)),
            affected_keys,
            _ALERT_DAY_KEY,
            "left_semi",
        )
        with store.commit() as transaction:
            digest.merge(transaction, _build_daily_digest(affected_changes))
            transaction.set_note(_LAST_ALERTED_VERSION_KEY, store.version)


def _extract_changes(views: DataFrame) -> DataFrame:
    return (
        views.dropna(subset=["data_table", "last_updated"])
        .withColumn("alert_date", to_date("last_updated"))
        .withColumn("label", recorded_label(col("statistics")))
        .filter(col("label").isin(CHANGE_LABELS))
    )


def _build_daily_digest(changes: DataFrame) -> DataFrame:
    alerts = collect_set(struct("data_table", "last_updated", "label")).alias("alerts")
    daily_alerts = changes.groupBy(*_ALERT_DAY_KEY).agg(alerts)
    return daily_alerts.selectExpr(
        *_ALERT_DAY_KEY,
        f"bigint(size(array_remove(alerts.label, '{DATA_CHANGED}'))) AS n_schema_changed",
        f"bigint(size(array_remove(alerts.label, '{SCHEMA_CHANGED}'))) AS n_data_changed",
        "sort_array(array_distinct(alerts.data_table)) AS data_tables",
    )


def stream_table_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert each table's column description from inventory rows, which may arrive out of order."""
    store = TableStore(spark, output_dir)
    column_stream = live_columns(
        read_stream(Lake(spark, data_dir), COLUMNS_TABLE, store, n_batches)
    )
    required_columns_expr = (
        "sort_array(filter(columns, c -> c.column_not_null).column_name)"
    )
    description_stream = collect_column_definitions(column_stream).selectExpr(
        *TABLE_KEY,
        "columns.column_name AS column_names",
        "columns.column_type AS column_types",
        f"nullif({required_columns_expr}, array()) AS required_columns",
    )
    descriptions = KeyedTable(store, DESCRIPTIONS, TABLE_KEY)
    run_available_batches(
        "table_columns", description_stream, store, descriptions.merge
    )
    return descriptions.read()
