"""Jobs that catalog the lake's snapshots, map layers and monthly probe readings.

Each load writes all its views atomically in a single commit.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, current_timestamp, struct, to_json

from milepost.functions.json_text import recorded_label
from milepost.model import (
    GEOGRAPHY_TABLE,
    IDENTIFICATION,
    METADATA,
    READINGS_TABLE,
    READINGS_SOURCE,
    ROAD_FAMILIES,
    SHAPES,
    SHAPES_SOURCE,
    STATE_YEAR,
    VIEWS_TABLE,
    DatasetFamily,
)
from milepost.operators import view_records
from milepost.operators.execution import materialize, union_all
from milepost.operators.row_changes import classify_versions
from milepost.operators.stack import SnapshotStack
from milepost.sources.catalog import Catalog
from milepost.sources.lake import Lake
from milepost.sources.store import Change

__all__ = [
    "append_views",
    "build_view_records",
    "load_identification_views",
    "load_metadata_views",
    "load_preflight",
    "load_shape_views",
    "load_travel_time_views",
    "load_views_incremental",
]

REFUSED_LOADS = "refused_loads"
REJECTED_SHAPES = "rejected_shapes"
REJECTED_READINGS = "rejected_readings"
_PERIOD_VIEW_COLUMNS = [
    "id",
    "source_id",
    "data_type",
    "interval_version",
    "geography_version",
    "data_table",
    "start_date",
    "end_date",
]

log = logging.getLogger(__name__)


class LoadRefusedError(RuntimeError):
    """Raised when views would be incomplete. ``blockers`` lists the snapshots and the reasons."""

    def __init__(self, message: str, blockers: DataFrame):
        super().__init__(message)
        self.blockers = blockers


def load_identification_views(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Classify each downloaded segment table against its previous version and append its view.

    This is a full load: snapshots that are already catalogued get another view. If the source, a
    state code or a valid timestamp is missing, nothing is appended. The causes are logged and
    written to ``refused_loads``, and the job returns an empty result, or raises if ``strict``.
    """
    return _load_or_report(
        Catalog(spark, data_dir, catalog_dir), [IDENTIFICATION], strict
    )


def load_metadata_views(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Classify each cached metadata table against its previous version and append its view.

    Load semantics and error handling match ``load_identification_views``.
    """
    return _load_or_report(Catalog(spark, data_dir, catalog_dir), [METADATA], strict)


def append_views(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    strict: bool = False,
    skip_existing: bool = False,
) -> DataFrame:
    """Load both road families in one commit and return the new views with all their columns.

    With ``skip_existing``, snapshots already referenced by a view of their source are skipped.
    Error handling matches ``load_identification_views``; a failure in either family aborts both.
    """
    catalog = Catalog(spark, data_dir, catalog_dir)
    return _load_or_report(catalog, ROAD_FAMILIES, strict, skip_existing)


def load_views_incremental(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append views for only the uncatalogued snapshots of both road families.

    Use this load for scheduled runs: it is idempotent and compares only the new snapshots and
    their predecessors. Error handling matches ``load_identification_views``.
    """
    return append_views(
        spark, data_dir, catalog_dir, strict, skip_existing=True
    ).select(
        "id",
        "source_id",
        "data_table",
        "geography_version",
        "version",
        "last_updated",
        recorded_label(col("statistics")).alias("label"),
    )


def build_view_records(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    skip_existing: bool = False,
) -> DataFrame:
    """Preview the views of both road families without assigning ids or writing anything.

    Unlike a load, this includes incomplete views, with nulls for the missing values.
    """
    catalog = Catalog(spark, data_dir, catalog_dir)
    records, _ = _prepare_views(
        catalog, catalog.lake.stacks(with_columns=True), skip_existing
    )
    return records


def append_snapshots(
    catalog: Catalog,
    change: Change,
    stacks: Sequence[SnapshotStack],
    skip_existing: bool = False,
) -> DataFrame:
    """Append views for the snapshots in ``stacks`` as part of ``change``, and return them.

    Raises:
        LoadRefusedError: If a view would be incomplete. This is checked before any snapshot rows
            are read.
    """
    records, blockers = _prepare_views(catalog, stacks, skip_existing)
    _raise_if_blocked(blockers)
    new_views = catalog.insert(
        change, VIEWS_TABLE, records, order=["source_id", "data_table"]
    )
    return catalog.conform(VIEWS_TABLE, new_views)


def _prepare_views(
    catalog: Catalog, stacks: Sequence[SnapshotStack], skip_existing: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the view records and load blockers for the snapshots to load."""
    geography = catalog.lake.read(GEOGRAPHY_TABLE)
    source_names = [stack.family.source_name for stack in stacks]
    source_ids = view_records.resolve_source_ids(catalog.sources, source_names)
    records, blockers = [], []
    for stack in stacks:
        family, pending = stack.family, stack.snapshots
        source_id = source_ids.get(family.source_name)
        if skip_existing:
            pending = materialize(
                view_records.find_uncatalogued_snapshots(
                    pending, catalog.views, source_id
                )
            )
            stack = stack.narrowed_to(pending)
        blockers.append(view_records.find_load_blockers(pending, geography, source_id))
        labelled = classify_versions(stack, pending)
        records.append(
            view_records.build_view_records(labelled, family, source_id, geography)
        )
    return union_all(records), union_all(blockers)


def report_refusal(change: Change, error: LoadRefusedError) -> None:
    """Log why a load was refused and append the blocked snapshots to ``refused_loads``."""
    log.error("%s; see %s", error, REFUSED_LOADS)
    change.append(
        REFUSED_LOADS, error.blockers.withColumn("refused_at", current_timestamp())
    )


def _raise_if_blocked(blockers: DataFrame) -> None:
    example_table = F.min(concat_ws(".", "state", "table_name"))
    causes = sorted(
        blockers.groupBy("problem").agg(F.count("*"), example_table).collect()
    )
    if causes:
        details = ", ".join(
            f"{problem} for {count} snapshots, such as {table}"
            for problem, count, table in causes
        )
        raise LoadRefusedError(f"Nothing was loaded: {details}", blockers)


def _load_or_report(
    catalog: Catalog,
    families: Sequence[DatasetFamily],
    strict: bool,
    skip_existing: bool = False,
) -> DataFrame:
    stacks = catalog.lake.stacks(families, with_columns=True)
    try:
        with catalog.store.commit() as change:
            return append_snapshots(catalog, change, stacks, skip_existing)
    except LoadRefusedError as error:
        with catalog.store.commit() as change:
            report_refusal(change, error)
        if strict:
            raise
        return catalog.views.limit(0)


def load_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """List problems that would block a load or make its results incorrect.

    Checks all families without writing anything. The problem codes are NO_STATE_CODE,
    SEVERAL_STATE_CODES, BAD_STAMP and NO_COLUMNS.
    """
    lake = Lake(spark, data_dir)
    return view_records.find_load_problems(
        lake.snapshots(), lake.live_columns(), lake.read(GEOGRAPHY_TABLE)
    )


def load_shape_views(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Catalog the yearly map layers, with their counts of shapes, valid shapes and codes.

    Shapes in layers without a state code or a valid year are written to ``rejected_shapes``.
    A rerun updates the views.
    """
    catalog = Catalog(spark, data_dir, catalog_dir)
    geography = catalog.lake.read(GEOGRAPHY_TABLE)
    shape_ids = catalog.lake.read(SHAPES).select("shape_id", *STATE_YEAR)
    views = _upsert_period_views(
        catalog,
        view_records.compute_layer_counts(catalog.lake.shapes(), geography),
        counts=view_records.LAYER_COUNTS,
        make_records=view_records.build_layer_view_records,
        source_name=SHAPES_SOURCE,
        rejects_table=REJECTED_SHAPES,
        judged_rows=view_records.validate_layers(shape_ids, geography),
    )
    return views.select(*_PERIOD_VIEW_COLUMNS, *view_records.LAYER_COUNTS)


def load_travel_time_views(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Catalog the probe readings by state and month, with their delivery counts.

    Readings without a timestamp or a state code are counted in ``rejected_readings``. A rerun
    updates the views to include late-arriving readings.
    """
    catalog = Catalog(spark, data_dir, catalog_dir)
    views = _upsert_period_views(
        catalog,
        view_records.compute_month_counts(
            catalog.lake.read(READINGS_TABLE), catalog.lake.read(GEOGRAPHY_TABLE)
        ),
        counts=view_records.MONTH_COUNTS,
        make_records=view_records.build_month_view_records,
        source_name=READINGS_SOURCE,
        rejects_table=REJECTED_READINGS,
    )
    return views.select(
        *_PERIOD_VIEW_COLUMNS, "last_updated", *view_records.MONTH_COUNTS
    )


def _upsert_period_views(
    catalog: Catalog,
    period_stats: DataFrame,
    counts: list[str],
    make_records: Callable[[DataFrame, int | None], DataFrame],
    source_name: str,
    rejects_table: str,
    judged_rows: DataFrame | None = None,
) -> DataFrame:
    """Upsert a view for each group in ``period_stats`` whose ``rejection`` is null.

    ``counts[0]`` names the row count column. Rejected groups are written to ``rejects_table``;
    if ``judged_rows`` is given, its rejected rows are written instead.
    """
    source_id = catalog.source_id(source_name)
    if source_id is None:
        log.error("Nothing was loaded: the source %s is not registered", source_name)
        return make_records(period_stats.limit(0), source_id).selectExpr(
            "bigint(NULL) AS id", "*"
        )

    period_stats = materialize(period_stats)
    records = make_records(period_stats.filter("rejection IS NULL"), source_id)
    records = records.withColumn("statistics", to_json(struct(*counts)))
    with catalog.store.commit() as change:
        validation_results = period_stats if judged_rows is None else judged_rows
        change.replace(
            rejects_table, validation_results.filter("rejection IS NOT NULL")
        )
        views = catalog.upsert_views(change, records)
    if change.n_written[rejects_table]:
        n_rejected = (
            period_stats.filter("rejection IS NOT NULL")
            .agg(F.sum(counts[0]))
            .first()[0]
        )
        log.warning(
            "%d rows of %s got no view; see %s", n_rejected, source_name, rejects_table
        )
    return views
