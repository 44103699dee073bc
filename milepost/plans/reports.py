"""Read-only catalog reports.

Reports read the catalog at ``catalog_dir``, defaulting to the lake's own catalog tables.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milepost.model import LISTING_TABLE
from milepost.operators import catalog_reports, catalog_upkeep
from milepost.sources.catalog import Catalog

__all__ = [
    "catalog_lake_reconciliation",
    "catalog_search",
    "change_rate_rollup",
    "latest_views",
    "representative_tables",
    "source_coverage_gaps",
    "source_freshness",
    "stale_source_metadata",
]


def catalog_lake_reconciliation(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Find tables missing from the catalog and orphaned views whose tables no longer exist."""
    catalog = Catalog.existing(spark, data_dir, catalog_dir)
    return catalog_reports.reconcile_with_lake(
        catalog.lake.read(LISTING_TABLE), catalog.views
    )


def latest_views(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Return the latest catalogued version for each dataset, area and period."""
    catalog = Catalog.existing(spark, data_dir, catalog_dir)
    return catalog_reports.latest_views(catalog.views, catalog.sources)


def representative_tables(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Return the table used to backfill or validate each source's column list."""
    catalog = Catalog.existing(spark, data_dir, catalog_dir)
    return catalog_upkeep.representative_tables(catalog.views)


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    as_of: datetime.date = datetime.date(2026, 1, 1),
) -> DataFrame:
    """Classify each dataset as FRESH, OVERDUE, UNSCHEDULED or NEVER_LOADED as of a given date."""
    catalog = Catalog.existing(spark, data_dir, catalog_dir)
    return catalog_reports.source_freshness(catalog.sources, catalog.views, as_of)


def source_coverage_gaps(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Find gaps between the covered periods of each dataset and area."""
    catalog = Catalog.existing(spark, data_dir, catalog_dir)
    return catalog_reports.find_coverage_gaps(catalog.views)


def change_rate_rollup(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Roll up version change rates by dataset, area and year.

    ``depth`` is the number of dimensions a row is grouped by, so 0 is the grand total.
    """
    catalog = Catalog.existing(spark, data_dir, catalog_dir)
    return catalog_reports.compute_change_rates(catalog.views)


def stale_source_metadata(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Find column lists that have drifted from the table schema; backfills never correct these."""
    catalog = Catalog.existing(spark, data_dir, catalog_dir)
    columns_df = catalog.lake.live_columns()
    return catalog_reports.find_stale_metadata(
        catalog.sources, catalog.views, columns_df
    )


def catalog_search(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    keywords: Sequence[str] = ("bridge", "inspection", "truck"),
) -> DataFrame:
    """Search dataset names, table columns and descriptions for whole-word keyword matches.

    A keyword scores 3, 2 and 1 points respectively, once per field. Matching is case-insensitive.
    """
    catalog = Catalog.existing(spark, data_dir, catalog_dir)
    columns_df = catalog.lake.live_columns()
    return catalog_reports.search_sources(
        catalog.sources, catalog.views, columns_df, keywords
    )
