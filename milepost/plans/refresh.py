"""Run end-to-end catalog maintenance as a resumable pipeline.

Each stage commits its writes atomically with its status. After a restart, a stage is therefore
either complete or not started, and the run resumes from the first incomplete stage.
A final commit marks the run as finished.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from milepost.functions.json_text import recorded_label
from milepost.model import (
    CHANGE_LABELS,
    DESCRIPTORS_TABLE,
    ROAD_FAMILIES,
    SOURCES_TABLE,
    VIEWS_TABLE,
    DatasetFamily,
)
from milepost.operators.execution import union_all
from milepost.operators.joins import join_lookup
from milepost.operators.stack import SnapshotStack
from milepost.plans.catalog import DEFAULT_SCHEMA_NAME, backfill, set_up
from milepost.plans.loads import LoadRefusedError, append_snapshots, report_refusal
from milepost.sources.catalog import Catalog
from milepost.sources.folder_reader import SnapshotFolders
from milepost.sources.store import Change, TableStore

__all__ = ["catalog_refresh", "load_folders"]

_FAMILIES = {family.name: family for family in ROAD_FAMILIES}

log = logging.getLogger(__name__)


def catalog_refresh(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    schema_name: str = DEFAULT_SCHEMA_NAME,
    run_id: str | None = None,
) -> DataFrame:
    """Set up the catalog, register datasets, load both road families and backfill column lists.

    A rejected load appends nothing, and downstream stages still run. Returns one row per
    source summarizing the changes made by this run.

    Resumes the previous run if it was interrupted; otherwise starts a new one. A ``run_id``
    permanently identifies a run: reusing it only retries the rejected loads, followed by
    the backfill.
    """
    catalog = Catalog(spark, data_dir, catalog_dir)
    run = RefreshRun(catalog.store, run_id)
    run.stage("set_up", partial(_set_up_catalog, catalog))
    run.stage("register", partial(_register_sources, catalog))
    _load_and_backfill(
        catalog, run, catalog.lake.stacks(with_columns=True), schema_name
    )
    summary_df = _summarize_run(catalog, run)
    run.end()
    return summary_df


def load_folders(
    spark: SparkSession,
    folders_dir: str,
    lake_dir: str,
    catalog_dir: str | None = None,
    families: Sequence[str] = tuple(_FAMILIES),
    schema_name: str = DEFAULT_SCHEMA_NAME,
) -> DataFrame:
    """Catalog a lake of ``<state>/<table_name>`` folders, inferring metadata from the files.

    Each family is loaded, and may be rejected, as in ``load_identification_views``. Column lists
    are then backfilled from the folders' schemas. The next call resumes an interrupted run.
    Returns the appended views joined with their source metadata.

    ``lake_dir`` supplies the state codes, and the sources and views that seed a new catalog.
    Each entry in ``families`` is a road family name or, from Python, any ``DatasetFamily``.
    """
    if unknown := [
        f for f in families if not isinstance(f, DatasetFamily) and f not in _FAMILIES
    ]:
        raise ValueError(f"The families {unknown} are not among {list(_FAMILIES)}")
    families = [_FAMILIES.get(family, family) for family in families]
    catalog = Catalog(spark, lake_dir, catalog_dir)
    folders = SnapshotFolders(spark, folders_dir)
    run = RefreshRun(catalog.store, job=f"load_folders:{folders_dir}")
    _load_and_backfill(
        catalog, run, map(folders.stack, families), schema_name, folders.columns()
    )

    views_df = _get_appended_views(catalog, run, families)
    metadata_df = catalog.sources.join(
        views_df.selectExpr("source_id AS id").distinct(), "id"
    )
    metadata_df = metadata_df.selectExpr(
        "id AS source_id", "metadata AS source_metadata"
    )
    enriched_df = join_lookup(views_df, metadata_df, ["source_id"])
    run.end()
    return enriched_df.select(*views_df.columns, "source_metadata")


class RefreshRun:
    """Track a run's progress in the catalog's commit metadata."""

    def __init__(
        self, store: TableStore, run_id: str | None = None, job: str = "refresh"
    ):
        self._store = store
        self._is_named = bool(run_id)
        self._note = f"{job}:{run_id or ''}"

    @property
    def outcomes(self) -> dict[str, dict]:
        """The ``finished`` flag, ``commits`` and ``report`` of each executed stage."""
        return self._store.note(self._note) or {}

    def stage(
        self, name: str, func: Callable[[Change], str], needs: Sequence[str] = ()
    ) -> None:
        """Run a stage in its own commit, unless it already completed after all its dependencies."""
        last_commits = {
            stage: max(self._commits(stage), default=0) for stage in (name, *needs)
        }
        if not last_commits[name] or last_commits[name] < max(last_commits.values()):
            with self._store.commit() as change:
                try:
                    commits = [*self._commits(name), self._store.version + 1]
                    outcome = {
                        "finished": True,
                        "commits": commits,
                        "report": func(change),
                    }
                except LoadRefusedError as error:
                    report_refusal(change, error)
                    outcome = {"finished": False, "commits": [], "report": str(error)}
                change.set_note(self._note, {**self.outcomes, name: outcome})
        log.info("%s: %s", name, self.outcomes[name]["report"])

    def after(self, name: str) -> list[TableStore]:
        """Return the catalog store as of each successful commit of the given stage."""
        return [self._store.at(commit) for commit in self._commits(name)]

    def end(self) -> None:
        """Clear the run state so the next call starts a new run. Named runs retain their state."""
        if not self._is_named:
            with self._store.commit() as change:
                change.set_note(self._note, None)

    def _commits(self, name: str) -> list[int]:
        return self.outcomes.get(name, {}).get("commits", [])


def _load_and_backfill(
    catalog: Catalog,
    run: RefreshRun,
    stacks: Iterable[SnapshotStack],
    schema_name: str,
    columns: DataFrame | None = None,
) -> None:
    load_stages = {f"load_{stack.family.name}": stack for stack in stacks}
    for name, stack in load_stages.items():
        run.stage(name, partial(_load_snapshots, catalog, stack))
    run.stage(
        "backfill",
        partial(_backfill, catalog, schema_name, columns),
        needs=list(load_stages),
    )


def _set_up_catalog(catalog: Catalog, change: Change) -> str:
    rejected_df = union_all(df.select() for df in set_up(catalog, change).values())
    return f"{change.n_written.total()} rows stored, {rejected_df.count()} rejected"


def _register_sources(catalog: Catalog, change: Change) -> str:
    descriptors_df = catalog.lake.read(DESCRIPTORS_TABLE)
    n_rejected = catalog.reject_nameless(change, descriptors_df)
    catalog.register(change, descriptors_df)
    return f"{change.n_written[SOURCES_TABLE]} sources registered, {n_rejected} descriptors rejected"


def _load_snapshots(catalog: Catalog, stack: SnapshotStack, change: Change) -> str:
    append_snapshots(catalog, change, [stack])
    return f"{change.n_written[VIEWS_TABLE]} views appended"


def _backfill(
    catalog: Catalog, schema_name: str, columns: DataFrame | None, change: Change
) -> str:
    n_filled = (
        backfill(catalog, change, schema_name, columns).filter("is_filled").count()
    )
    return f"{n_filled} column lists filled"


def _get_appended_views(
    catalog: Catalog, run: RefreshRun, families: Sequence[DatasetFamily]
) -> DataFrame:
    def read_appended_views(store: TableStore) -> DataFrame:
        written_df = store.read_written(VIEWS_TABLE)
        if store.at(store.version - 1).has(VIEWS_TABLE):
            return written_df
        # The first write to a catalog also copies the lake's views, so exclude those.
        return written_df.join(catalog.lake.read(VIEWS_TABLE), "id", "left_anti")

    load_stores = (
        store for family in families for store in run.after(f"load_{family.name}")
    )
    return union_all([catalog.views.limit(0), *map(read_appended_views, load_stores)])


def _get_backfilled_sources(backfilled: TableStore) -> DataFrame:
    missing_df = (
        backfilled.at(backfilled.version - 1)
        .read(SOURCES_TABLE)
        .filter("metadata IS NULL")
    )
    populated_df = backfilled.read(SOURCES_TABLE).filter("metadata IS NOT NULL")
    return populated_df.join(missing_df, "id", "left_semi").selectExpr(
        "id", "true AS is_filled"
    )


def _summarize_run(catalog: Catalog, run: RefreshRun) -> DataFrame:
    """Summarize the run from its commits, so that work from earlier attempts is included."""
    (registration_store,) = run.after("register")
    registered_df = registration_store.read_written(SOURCES_TABLE).selectExpr(
        "id", "true AS is_new"
    )
    backfilled_df = union_all(map(_get_backfilled_sources, run.after("backfill")))
    new_views_df = _get_appended_views(catalog, run, ROAD_FAMILIES)
    source_key = col("source_id").alias("id")
    append_stats_df = new_views_df.groupBy(source_key).agg(
        count("*").alias("n_appended"),
        count_if(recorded_label(col("statistics")).isin(CHANGE_LABELS)).alias(
            "n_changed"
        ),
    )
    view_stats_df = catalog.views.groupBy(source_key).agg(
        count("*").alias("n_views"), F.max("data_table").alias("greatest_data_table")
    )
    summary_df = catalog.sources.select("id", "name")
    for stats_df in (registered_df, view_stats_df, append_stats_df, backfilled_df):
        summary_df = summary_df.join(stats_df, "id", "left")
    summary_df = summary_df.select(
        "name",
        "is_new",
        "n_views",
        "n_appended",
        "n_changed",
        "greatest_data_table",
        "is_filled",
    )
    return summary_df.fillna(0).fillna(False)
