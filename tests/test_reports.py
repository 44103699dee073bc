"""Tests for catalog reports, using small inputs with hand-computed expected results."""

import json

from milepost.model import LABEL_MEMBER, SOURCES_TABLE, VIEWS_TABLE
from milepost.plans import reports
from milepost.plans.catalog import dedupe_views
from tests.compare import by_key, rows
from tests.lakes import parse_date, parse_timestamp, view


def test_coverage_gaps_include_only_uncovered_days(spark, lake):
    periods = [
        ("01", "10"),
        ("02", "03"),
        ("05", "06"),
        ("11", "12"),
        ("15", "15"),
        ("14", "13"),
    ]
    for view_id, (start, end) in enumerate(periods):
        dates = {
            "start_date": parse_date(f"2020-01-{start}"),
            "end_date": parse_date(f"2020-01-{end}"),
        }
        lake.add(VIEWS_TABLE, view(view_id, 1, **dates))
    gaps = reports.source_coverage_gaps(spark, lake.write())
    assert rows(gaps) == [
        (1, None, parse_date("2020-01-13"), parse_date("2020-01-14"), 2)
    ]


def test_latest_views_treats_null_timestamp_as_oldest_and_breaks_ties_by_highest_id(
    spark, lake
):
    tied = {"last_updated": parse_timestamp("2020-01-01")}
    lake.add(
        VIEWS_TABLE,
        view(1, 7, "a.x", **tied),
        view(2, 7, "a.x", **tied),
        view(3, 7, "a.y"),
    )
    latest = reports.latest_views(spark, lake.write())
    assert rows(latest, "view_id", "source_name", "n_versions") == [(2, None, 2)]


def test_dedupe_keeps_views_with_null_or_differently_quoted_tables(spark, lake):
    lake.add(
        VIEWS_TABLE,
        view(1, 1, "a.x"),
        view(2, 1, "a.x"),
        view(3, 1, '"a".x'),
        view(4, 1),
        view(5, 1),
    )
    lake.add(VIEWS_TABLE, view(6, 2, "a.x"), view(7, 2, "a.x", publisher=""))
    deduped = by_key(
        dedupe_views(spark, lake.write()), "id", "n_dropped", "is_conflicting"
    )
    assert deduped == {
        1: (1, False),
        3: (0, False),
        4: (0, False),
        5: (0, False),
        6: (1, True),
    }


def test_change_rate_deduplicates_views_and_excludes_initial_versions(spark, lake):
    labels = [
        ("a", "DATA_CHANGED"),
        ("a", "UNCHANGED"),
        ("b", "INITIAL_VERSION"),
        ("c", "other"),
    ]
    for view_id, (table, label) in enumerate([*labels, *[(None, "UNCHANGED")] * 3]):
        lake.add(
            VIEWS_TABLE,
            view(view_id, 1, table, statistics=json.dumps({LABEL_MEMBER: label})),
        )
    rates = reports.change_rate_rollup(spark, lake.write())
    actual = by_key(
        rates, "depth", "n_initial", "n_unchanged", "n_unlabelled", "change_rate"
    )
    assert actual == dict.fromkeys(range(4), (1, 3, 1, 0.25))


def test_reconciliation_ignores_quotes_and_is_case_sensitive(spark, lake):
    lake.table("ny", "a")
    lake.table("ny", "b")
    targets = ['"ny"."a"', "ny.a.extra", "ny.B", "dotless"]
    lake.add(
        VIEWS_TABLE,
        *(view(index, index, target) for index, target in enumerate(targets)),
    )
    report = reports.catalog_lake_reconciliation(spark, lake.write())
    assert by_key(report, "table_name", "n_sources", "status") == {
        "a": (2, "CATALOGUED"),
        "b": (0, "UNCATALOGUED"),
        "B": (1, "DANGLING"),
    }


def test_source_metadata_is_stale_with_undocumented_or_obsolete_columns(spark, lake):
    lake.table("ny", "t", ["a", "b"])
    metadata_by_source = {
        1: [{"name": "b", "type": "wrong"}, {"name": "a"}, "c", {"name": 1}],
        2: [{"name": "a"}, {"name": "B"}, {"name": "B"}],
        3: [],
        4: {"name": "a"},
    }
    for source_id, metadata in metadata_by_source.items():
        lake.add(
            SOURCES_TABLE,
            {"id": source_id, "name": str(source_id), "metadata": json.dumps(metadata)},
        )
        lake.add(VIEWS_TABLE, view(source_id, source_id, "ny.t"))
    report = reports.stale_source_metadata(spark, lake.write())
    assert by_key(report, "source_id", "undocumented", "obsolete", "is_stale") == {
        1: ([], [], False),
        2: (["b"], ["B"], True),
        3: (["a", "b"], [], True),
    }


def test_search_counts_keyword_once_per_field_and_ranks_ties_equally(spark, lake):
    lake.table("ny", "t", ["truck_count", "Truck share", "bridges"])
    descriptions = {"TRUCK": "truck, truck", "b": "truck", "c": "Bridge", "d": "trucks"}
    for source_id, (name, description) in enumerate(descriptions.items()):
        lake.add(
            SOURCES_TABLE, {"id": source_id, "name": name, "description": description}
        )
    lake.add(VIEWS_TABLE, view(1, 0, "ny.t"), view(2, 0, '"ny".t'), view(3, 99, "ny.t"))
    results = reports.catalog_search(spark, lake.write())
    assert by_key(results, "name", "score", "score_rank") == {
        "TRUCK": (6, 1),
        "b": (1, 2),
        "c": (1, 2),
    }
