"""Tests for model accuracy on held-out data and for the absence of data leakage."""

import json
import math
from statistics import fmean, pvariance

import pytest
from pyspark.sql.functions import col, lit, when

from milepost.model import (
    DATA_CHANGED,
    LABEL_MEMBER,
    SOURCES_TABLE,
    UNCHANGED,
    VIEWS_TABLE,
)
from milepost.operators.topics import suggest_topics
from milepost.plans import estimates
from milepost.sources.lake import Lake
from tests.compare import by_key, rows, run_sql
from tests.lakes import parse_timestamp, make_segment


def test_topic_suggestions_meet_accuracy_threshold(spark, samples):
    suggestions = estimates.suggest_source_categories(
        spark, str(samples / "sf0.1")
    ).collect()
    topics = {row.topic for row in suggestions} - {None}
    assert all(
        row.suggested in topics and 0 <= row.confidence <= 1 for row in suggestions
    )
    assert fmean(row.suggested == row.topic for row in suggestions if row.topic) >= 0.7


def test_source_topic_does_not_leak_into_its_own_suggestion(spark, samples):
    sources = Lake(spark, samples / "sf0.01").read(SOURCES_TABLE)
    source_id = sources.filter("length(description) BETWEEN 20 AND 150").first().id

    def get_suggestion(topic):
        category = when(col("id") == source_id, lit([topic])).otherwise(col("category"))
        suggestions = suggest_topics(sources.withColumn("category", category))
        return by_key(suggestions, "source_id", "suggested", "confidence")[source_id]

    assert (
        get_suggestion("TRAFFIC")
        == get_suggestion("UNHEARD OF")
        == get_suggestion(None)
    )


def test_topic_is_suggested_only_if_another_source_has_it(spark, lake):
    lake.add(
        SOURCES_TABLE, {"id": 1, "name": "a", "category": ["A"], "description": "word"}
    )
    lake.add(SOURCES_TABLE, {"id": 2, "name": "b", "category": [None, "B"]})
    suggestions = estimates.suggest_source_categories(spark, lake.write())
    assert rows(suggestions) == [(1, "A", None, None), (2, None, "A", 1.0)]


def test_forecasts_outperform_base_rate(spark, samples):
    data_dir = str(samples / "sf0.1")
    query = "FROM targeted_views WHERE label IN ('UNCHANGED', 'DATA_CHANGED', 'SCHEMA_CHANGED')"
    training = run_sql(data_dir, f"{query} AND last_updated < '2025-01-01'")
    held_out = run_sql(data_dir, f"{query} AND last_updated >= '2025-01-01'")
    base_rate = fmean(view["label"] != UNCHANGED for view in training)

    forecasts = estimates.forecast_view_changes(spark, data_dir).collect()
    assert sorted(row[:3] for row in forecasts) == sorted(
        (view["id"], view["source_id"], view["label"] != UNCHANGED) for view in held_out
    )
    brier_score = fmean((row.probability - row.is_changed) ** 2 for row in forecasts)
    assert brier_score <= 0.85 * fmean(
        (base_rate - row.is_changed) ** 2 for row in forecasts
    )


def test_forecast_uses_only_strictly_earlier_labels(spark, lake):
    histories = {
        1: [
            ("01", DATA_CHANGED),
            ("02", DATA_CHANGED),
            ("02", DATA_CHANGED),
            ("03", DATA_CHANGED),
        ],
        2: [
            ("01", DATA_CHANGED),
            ("02", UNCHANGED),
            ("02", UNCHANGED),
            ("03", UNCHANGED),
        ],
    }
    for source_id, history in histories.items():
        for index, (month, label) in enumerate(history):
            key = {"id": 10 * source_id + index, "source_id": source_id}
            statistics = json.dumps({LABEL_MEMBER: label})
            lake.add(
                VIEWS_TABLE,
                key
                | {
                    "last_updated": parse_timestamp(f"2025-{month}-01"),
                    "statistics": statistics,
                },
            )

    probs = by_key(
        estimates.forecast_view_changes(spark, lake.write()), "view_id", "probability"
    )
    assert probs[11] == probs[12] == probs[21] == probs[22]
    assert 0 < probs[23] < probs[10] < probs[11] < probs[13] < 1


def test_volume_predictions_meet_error_threshold(spark, samples):
    predictions = estimates.impute_traffic_volume(
        spark, str(samples / "sf0.01")
    ).collect()
    observed = [row for row in predictions if not row.is_imputed]
    log_mse = fmean(math.log(row.predicted / row.aadt) ** 2 for row in observed)
    assert log_mse <= 0.3 * pvariance(math.log(row.aadt) for row in observed)


def test_volume_imputation_covers_all_latest_segments(spark, odd_lake):
    actual = estimates.impute_traffic_volume(spark, odd_lake).collect()
    expected = run_sql(
        odd_lake,
        "SELECT state, data_year, tmc, if(aadt > 0, aadt, NULL) FROM latest_segments",
    )
    assert sorted(row[:4] for row in actual) == sorted(
        tuple(row.values()) for row in expected
    )
    assert all(
        0 < row.predicted < math.inf and row.filled == (row.aadt or row.predicted)
        for row in actual
    )


def test_volume_prediction_excludes_same_tmc_across_states(spark, lake):
    lake.chain([make_segment("a", aadt=100), make_segment("b", aadt=0)])
    lake.chain([make_segment("a", aadt=100)], state="nj", year=2021)
    predictions = rows(
        estimates.impute_traffic_volume(spark, lake.write()), "tmc", "predicted"
    )
    assert predictions == [
        ("a", None),
        ("a", None),
        ("b", pytest.approx(100, rel=1e-3)),
    ]


def test_anomalous_downloads_rank_above_normal_changes(spark, lake):
    def make_network(version, scale=1.0, size=60):
        return [
            make_segment(str(n), miles=(n + 1) * scale, aadt=900 + (n < version))
            for n in range(size)
        ]

    lake.chain(*(make_network(version) for version in range(25)))
    _, in_kilometres, corrected = lake.chain(
        make_network(0), make_network(0, scale=1.609), make_network(1), year=2021
    )
    _, truncated, complete = lake.chain(
        make_network(0), make_network(0, size=9), make_network(0), year=2022
    )
    scores = estimates.snapshot_anomaly_scores(spark, lake.write())

    ranked = rows(scores, "suspicion_rank", "score", "table_name")
    assert [rank for rank, _, _ in ranked] == list(range(1, 29))
    assert {name for _, _, name in ranked[:2]} == {in_kilometres, truncated}
    assert ranked[1][1] > 10 * ranked[2][1]
    assert by_key(scores, "table_name", "main_cause")[truncated] == "size_shift"
    assert rows(scores.filter("is_recovery"), "table_name") == [
        (corrected,),
        (complete,),
    ]
