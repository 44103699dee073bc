"""Jobs that reconcile cached segment metadata, check its freshness and rebuild it."""

import datetime
import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    format_string,
    localtimestamp,
    substring,
    to_date,
    when,
)

from milepost.functions.json_text import recorded_label
from milepost.functions.names import qualified_name
from milepost.model import (
    CHANGE_LABELS,
    COLUMNS_TABLE,
    GEOGRAPHY_TABLE,
    LISTING_TABLE,
    METADATA,
    READINGS_TABLE,
    SNAPSHOT_KEY,
    STATE_YEAR,
    TABLE_KEY,
)
from milepost.operators import cached_metadata
from milepost.operators.constraints import constraint_violations
from milepost.operators.execution import materialize, materialize_with_metrics
from milepost.operators.stack import SnapshotStack
from milepost.plans.loads import LoadRefusedError, append_snapshots, report_refusal
from milepost.plans.quality import CATALOG_RULES
from milepost.sources.catalog import SNAPSHOTS_LOCATION, Catalog
from milepost.sources.footers import declare_columns
from milepost.sources.lake import Lake
from milepost.sources.store import Change, TableStore
from milepost.streaming.catalog import stream_change_alerts

__all__ = [
    "build_segment_metadata",
    "metadata_reconciliation",
    "rebuild_stale_metadata",
    "stale_metadata_snapshots",
]

REBUILD_PLAN = "rebuild_plan"
REBUILT_VIEWS = "rebuilt_views"
VIOLATIONS = "catalog_violations"
_STAMP_FORMAT = "%Y%m%d%H%M%S"
# Download columns that are copied only in a full build.
_FULL_BUILD_ONLY_COLUMNS = ("direction", "f_system")

log = logging.getLogger(__name__)


def metadata_reconciliation(
    spark: SparkSession, data_dir: str, snapshots_dir: str | None = None
) -> DataFrame:
    """Reconcile each cached snapshot with the download that was current when it was built.

    Snapshots built in ``snapshots_dir`` are included.
    """
    downloads, cache = Lake(spark, data_dir, snapshots_dir).stacks()
    return cached_metadata.reconcile_with_downloads(cache, downloads)


def stale_metadata_snapshots(
    spark: SparkSession, data_dir: str, snapshots_dir: str | None = None
) -> DataFrame:
    """Classify the cache for each state and year as CURRENT, STALE or MISSING.

    A download with no row changes does not make the cache stale. Snapshots built in
    ``snapshots_dir`` count as part of the cache.
    """
    downloads, cache = Lake(spark, data_dir, snapshots_dir).stacks()
    return cached_metadata.find_stale_caches(
        cache.snapshots, cached_metadata.with_checksums(downloads)
    )


def build_segment_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: str | None = None,
) -> DataFrame:
    """Build a new metadata snapshot per state and year from downloads, shapes and readings.

    The rows, listing entries and column declarations are committed atomically. Existing snapshots
    are never overwritten, including any with the same ``stamp``. ``stamp`` is a yyyyMMddHHmmss
    timestamp and defaults to the current UTC time.
    """
    stamp = _validate_stamp(
        stamp or datetime.datetime.now(datetime.UTC).strftime(_STAMP_FORMAT)
    )
    lake = Lake(spark, data_dir)
    store = TableStore(spark, output_dir)
    downloads = lake.downloads()
    matches_stamp = col("table_name").endswith(f"_v{stamp}")
    if store.has(LISTING_TABLE):
        existing = lake.snapshots(
            [METADATA], store.read(LISTING_TABLE).filter(matches_stamp)
        )
        downloads = _get_latest_downloads_for_chains(
            downloads, downloads.latest.join(existing, STATE_YEAR, "left_anti")
        )
    with store.commit() as change:
        _write_snapshots(change, lake, downloads, stamp)

    stored = (
        store.read(METADATA.name)
        .filter(matches_stamp)
        .withColumnRenamed("table_schema", "state")
    )
    year = (
        substring("table_name", len(METADATA.name) + 2, 4)
        .cast("int")
        .alias("data_year")
    )
    return stored.select(
        "state", year, *stored.drop(*SNAPSHOT_KEY, *_FULL_BUILD_ONLY_COLUMNS).columns
    )


def rebuild_stale_metadata(
    spark: SparkSession,
    data_dir: str,
    snapshots_dir: str | None = None,
    catalog_dir: str | None = None,
    stamp: str = "20260101000000",
) -> DataFrame:
    """Rebuild missing and stale metadata, catalog it, emit alerts and validate the result.

    New snapshots are versioned with ``stamp`` and written to ``snapshots_dir``, which defaults to
    the catalog location. Constraint violations are written to ``catalog_violations``. Returns one
    row per download chain (state and year) with its old and new status and what was built for it.
    An interrupted run resumes on the next call with the same stamp, and rerunning a completed run
    adds nothing.
    """
    store = TableStore(spark, snapshots_dir or catalog_dir)
    lake = Lake(spark, data_dir, store.location)
    checkpoint_key = f"rebuild:{_validate_stamp(stamp)}"
    downloads = cached_metadata.with_checksums(lake.downloads())
    if store.note(checkpoint_key) is None:
        plan, needs_rebuild = _plan_rebuild(lake, downloads, stamp)
        if needs_rebuild:
            pending_downloads = _get_latest_downloads_for_chains(
                downloads, plan.filter("table_name IS NOT NULL")
            )
            with store.commit() as change:
                _write_snapshots(
                    change,
                    lake,
                    pending_downloads,
                    stamp,
                    left_out=_FULL_BUILD_ONLY_COLUMNS,
                )
                change.replace(REBUILD_PLAN, plan)
                change.set_note(checkpoint_key, store.version + 1)

    catalog = Catalog(spark, data_dir, catalog_dir, store.location)
    views = catalog.views.limit(0)
    if build_version := store.note(checkpoint_key):
        plan = store.at(build_version).read(REBUILD_PLAN)
        views = _append_views_if_missing(catalog, store.at(build_version))
    _report_violations(catalog)
    alerts = stream_change_alerts(spark, data_dir, catalog.store.location)
    outcome = _get_rebuild_outcome(catalog.lake, downloads, plan, views, alerts)
    with TableStore(spark, store.location).commit() as change:
        change.set_note(checkpoint_key, None)
    return outcome


def _validate_stamp(stamp: str) -> str:
    if (
        datetime.datetime.strptime(stamp, _STAMP_FORMAT).strftime(_STAMP_FORMAT)
        != stamp
    ):
        raise ValueError(f"The stamp {stamp!r} is not written as yyyyMMddHHmmss")
    return stamp


def _metadata_table_name(stamp: str) -> Column:
    return format_string(f"{METADATA.name}_%04d_v{stamp}", "data_year")


def _get_latest_downloads_for_chains(
    downloads: SnapshotStack, chains: DataFrame
) -> SnapshotStack:
    """Return the latest download for each state and year in ``chains``."""
    latest = materialize(downloads.latest.join(chains, STATE_YEAR, "left_semi"))
    return replace(
        downloads.narrowed_to(latest, with_predecessors=False), snapshots=latest
    )


def _write_snapshots(
    change: Change,
    lake: Lake,
    downloads: SnapshotStack,
    stamp: str,
    left_out: tuple[str, ...] = (),
) -> None:
    """Append a snapshot per state and year. Columns in ``left_out`` are null and not declared."""
    key_columns = col("state").alias("table_schema"), _metadata_table_name(stamp).alias(
        "table_name"
    )
    segments = cached_metadata.build_metadata(
        downloads, lake.shapes(), lake.read(READINGS_TABLE), lake.read(GEOGRAPHY_TABLE)
    )
    rows = segments.select(*key_columns, *segments.drop(*STATE_YEAR).columns)
    written_rows = change.append(
        METADATA.name, rows.drop(*left_out).to(rows.schema)
    ).drop(*left_out)
    listing_entries = downloads.latest.select(
        *key_columns, localtimestamp().alias("listed_at")
    )
    tables = change.append(LISTING_TABLE, listing_entries)
    change.append(
        COLUMNS_TABLE, declare_columns(tables, written_rows.drop(*TABLE_KEY).schema)
    )


def _plan_rebuild(
    lake: Lake, downloads: SnapshotStack, stamp: str
) -> tuple[DataFrame, bool]:
    """Return the rebuild plan and whether any snapshots need to be built.

    The plan has the ``old_status`` and the ``table_name`` to build for each state and year.
    """
    cached_snapshots = materialize(lake.snapshots([METADATA]))
    existing = cached_snapshots.filter(col("stamp") == stamp).selectExpr(
        *STATE_YEAR, "true AS is_taken"
    )
    table_name = when(
        expr("status != 'CURRENT' AND is_taken IS NULL"), _metadata_table_name(stamp)
    )
    plan, metrics = materialize_with_metrics(
        cached_metadata.find_stale_caches(cached_snapshots, downloads)
        .join(existing, STATE_YEAR, "left")
        .select(
            *STATE_YEAR,
            col("status").alias("old_status"),
            table_name.alias("table_name"),
        ),
        n_to_build=count("table_name"),
    )
    return plan, metrics["n_to_build"] > 0


def _append_views_if_missing(catalog: Catalog, build_store: TableStore) -> DataFrame:
    """Return views for one commit's snapshots, appending them unless an interrupted run did."""
    build_id = [build_store.location, build_store.version]
    if catalog.store.note(REBUILT_VIEWS) != build_id:
        (cache,) = catalog.lake.stacks([METADATA], with_columns=True)
        new_snapshots = materialize(
            cache.snapshots.join(
                build_store.read(REBUILD_PLAN), SNAPSHOT_KEY, "left_semi"
            )
        )
        with catalog.store.commit() as change:
            try:
                stacks = [
                    replace(cache.narrowed_to(new_snapshots), snapshots=new_snapshots)
                ]
                views = append_snapshots(catalog, change, stacks)
            except LoadRefusedError as error:
                report_refusal(change, error)
                views = catalog.views.limit(0)
            change.replace(REBUILT_VIEWS, views)
            change.set_note(REBUILT_VIEWS, build_id)
            change.set_note(SNAPSHOTS_LOCATION, build_store.location)
    return catalog.store.read(REBUILT_VIEWS)


def _report_violations(catalog: Catalog) -> None:
    violations = materialize(constraint_violations(catalog.read, CATALOG_RULES))
    if n_violations := violations.count():
        log.warning(
            "%d keys break a rule of the catalog; see %s", n_violations, VIOLATIONS
        )
    if n_violations or catalog.store.has(VIOLATIONS):
        catalog.store.publish(VIOLATIONS, violations)


def _get_rebuild_outcome(
    lake: Lake,
    downloads: SnapshotStack,
    plan: DataFrame,
    views: DataFrame,
    digest: DataFrame,
) -> DataFrame:
    """Join the rebuild plan with the resulting counts, labels, alerts and cache status."""
    count_columns = {"n_rows": "*", "n_speeds": "avg_speed", "n_boxes": "bounding_box"}
    (cache,) = lake.stacks([METADATA])
    snapshot_counts = (
        cache.narrowed_to(plan, with_predecessors=False)
        .rows.groupBy(*SNAPSHOT_KEY)
        .agg(*(count(column).alias(name) for name, column in count_columns.items()))
    )
    alert_key = ["source_id", "alert_date", "data_table"]
    alerts = digest.withColumn("data_table", explode("data_tables"))
    labels = (
        views.withColumn("alert_date", to_date("last_updated"))
        .join(alerts.selectExpr(*alert_key, "true AS is_listed"), alert_key, "left")
        .select(
            "data_table", recorded_label(col("statistics")).alias("label"), "is_listed"
        )
    )
    return (
        plan.withColumn("data_table", qualified_name("state", "table_name"))
        .join(snapshot_counts, SNAPSHOT_KEY, "left")
        .join(labels, "data_table", "left")
        .join(cached_metadata.find_stale_caches(cache.snapshots, downloads), STATE_YEAR)
        .selectExpr(
            *STATE_YEAR,
            "old_status",
            "table_name AS new_table",
            *(
                f"IF(table_name IS NULL, NULL, coalesce({name}, 0)) AS {name}"
                for name in count_columns
            ),
            "label",
            f"(is_listed AND label IN {tuple(CHANGE_LABELS)}) IS TRUE AS is_alerted",
            "status AS new_status",
        )
    )
