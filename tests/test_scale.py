"""Tests for large-data code paths and the query plans of jobs that process data rows."""

import itertools
import json
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from milepost import sql_forms
from milepost.functions import json_text
from milepost.jobs import JOBS
from milepost.model import IDENTIFICATION, SHAPES
from milepost.operators import execution, joins, master, row_changes
from milepost.sources import lake as lake_module
from milepost.sources.lake import Lake
from tests.compare import assert_matches_sql, rows
from tests.failures import simulate_executor_loss
from tests.lakes import download_name, make_segment


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable broadcasts, salt keys with only a few rows, and treat snapshot chains as long."""
    settings = {
        joins.BROADCAST_LIMIT_SETTING: "-1",
        joins.ROWS_PER_SALT_SETTING: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    monkeypatch.setattr(lake_module, "_SMALL_LISTING_BYTES", 0)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "classify_versions",
        "segment_history",
        "column_distribution_drift",
        "latest_views",
    ],
)
def test_jobs_match_sql_with_broadcasts_disabled(spark, odd_lake, name):
    result = JOBS[name](spark, odd_lake)
    assert_matches_sql(result, odd_lake, sql_forms.load(name))


@pytest.mark.usefixtures("as_if_large", "many_partitions")
@pytest.mark.parametrize("name", ["append_views", "snapshot_delta_archive"])
def test_write_jobs_recover_from_executor_loss(spark, odd_lake, name):
    with simulate_executor_loss(spark):
        result = JOBS[name](spark, odd_lake)
    assert_matches_sql(result, odd_lake, sql_forms.load(name))


@pytest.mark.usefixtures("as_if_large", "many_partitions")
def test_salted_join_distributes_hot_key_from_single_input_partition(spark):
    skewed_df = spark.range(0, 400, 1, 1).selectExpr(
        "1L AS key", "map('id', id) AS payload"
    )
    joined = joins.join_lookup(skewed_df, spark.range(3).toDF("key"), ["key"])
    assert joined.select(spark_partition_id()).distinct().count() > 4


@pytest.mark.usefixtures("as_if_large", "many_partitions")
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, how):
    skewed_df = spark.range(0, 400, 1, 40).selectExpr(
        "IF(id % 10 > 0, 1, nullif(id % 7, 3)) AS key"
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key bigint, x string"
    )
    joined = joins.join_lookup(skewed_df, lookup_df, ["key"], how)

    assert rows(joined) == rows(skewed_df.join(lookup_df, "key", how))
    tasks = (
        joined.withColumn("task", spark_partition_id()).filter("key = 1").select("task")
    )
    assert how == "left_anti" or tasks.distinct().count() > 4


def test_classify_versions_scans_once_and_shuffles_only_fingerprints(
    spark, samples, capsys
):
    downloads = Lake(spark, samples / "sf0.001").downloads(with_columns=True)
    plan = get_query_plan(row_changes.classify_versions(downloads), capsys)

    assert plan.count("Location:") == 1
    assert "download_timestamp" not in plan and "Python" not in plan
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*?)\)", plan)
    ]
    assert shuffle_keys == [["snapshot_id", "hash_high", "hash_low"], ["snapshot_id"]]


@pytest.mark.parametrize(
    "name", ["validate_geojson", "geojson_bounds", "geometry_quality_audit"]
)
def test_typical_geojson_is_parsed_once_in_jvm(spark, lake, capsys, monkeypatch, name):
    def require_all_null(texts: pa.Array) -> pa.Array:
        if texts.null_count < len(texts):
            raise ValueError("an ordinary text was sent to Python")
        return texts

    line = json.dumps({"type": "LineString", "coordinates": [[0, 0]] * 999, "😀": "\n"})
    for shape_id, text in enumerate([line, line[:99], None]):
        lake.add(
            SHAPES,
            {"shape_id": shape_id, "geojson_type": "LineString", "geojson": text},
        )
    monkeypatch.setattr(json_text, "fit_texts", require_all_null)
    result = JOBS[name](spark, lake.write()).dropna()

    assert re.findall(r"parseJson\(([a-z]+)", get_query_plan(result, capsys)) == [
        "concat",
        "python",
    ]
    assert len(result.collect()) == 1


def test_snapshots_partitioned_by_table_use_partition_pruning(spark, lake, tmp_path):
    old_table, _ = lake.chain([make_segment("a")], [make_segment("b")])
    unpartitioned = Lake(spark, lake.write())
    partitioned = Lake(spark, tmp_path / "partitioned")
    unpartitioned.read("table_listing").write.parquet(partitioned.path("table_listing"))
    writer = unpartitioned.read(IDENTIFICATION.name).write.partitionBy(
        "table_schema", "table_name"
    )
    writer.parquet(partitioned.path(IDENTIFICATION.name))
    for path in tmp_path.glob(f"partitioned/**/table_name={old_table}/*.parquet"):
        path.write_text("damaged on purpose, so that reading it would fail")

    assert rows(partitioned.downloads().latest_segments(["road"]), "tmc") == [("b",)]


def test_incremental_load_skips_rows_of_older_snapshots(spark, lake, location):
    lake.road_catalog().chain([make_segment("a")])
    lake.write()
    lake.snapshot(download_name(2), [make_segment("b")])
    JOBS["load_views_incremental"](spark, lake.write(), location)

    # Deliberately corrupt the first snapshot's data, leaving only its Parquet footer readable.
    oldest_file = lake.root / f"{IDENTIFICATION.name}.parquet" / "part-000.parquet"
    oldest_file.write_bytes(bytes(300) + oldest_file.read_bytes()[300:])
    lake.snapshot(download_name(3), [make_segment("c")])
    loaded = JOBS["load_views_incremental"](spark, lake.write(), location)
    assert rows(loaded, "label") == [("DATA_CHANGED",)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        JOBS["classify_versions"](spark, lake.write()).collect()


@pytest.mark.parametrize(
    "name",
    ["load_views_incremental", "stream_snapshot_labels", "merge_current_segments"],
)
def test_older_snapshots_are_skipped_with_large_backlog(spark, lake, location, name):
    def write_snapshots(day, years):
        for state, year in itertools.product(["ny", "nj"], years):
            lake.snapshot(
                download_name(day, year), [make_segment(f"new on {day}")], state=state
            )
        return lake.write()

    lake.road_catalog()
    write_snapshots(1, [2010])
    JOBS[name](spark, write_snapshots(2, [2010]), location)

    # Deliberately corrupt the first snapshots' data, leaving only the Parquet footer readable.
    oldest_file = lake.root / f"{IDENTIFICATION.name}.parquet" / "part-000.parquet"
    oldest_file.write_bytes(bytes(300) + oldest_file.read_bytes()[300:])
    for day in range(3, 8):
        write_snapshots(day, range(2005, 2020))
    options = {"n_batches": 1} if name.startswith("stream_") else {}
    n_rows = len(JOBS[name](spark, lake.write(), location, **options).collect())
    assert n_rows == {"load": 150, "stream": 154, "merge": 14}[name.partition("_")[0]]


def test_master_table_is_built_in_one_scan(spark, samples, capsys):
    segments, _ = master.build_master(Lake(spark, samples / "sf0.001").downloads())
    assert get_query_plan(segments, capsys).count("Location:") == 1


def test_comparable_rows_shuffles_once_before_aggregation(spark, lake, capsys):
    lake.chain(
        [make_segment("a", miles=1.5), make_segment("b"), make_segment("a", miles=1.5)],
        [make_segment("b")],
    )
    result = JOBS["comparable_rows"](spark, lake.write())

    plan_nodes = re.findall(
        r"\n\(\d+\) (Exchange|\w+Aggregate|Sort)", get_query_plan(result, capsys)
    )
    assert plan_nodes == ["Exchange", "HashAggregate", "HashAggregate"]
    assert rows(result, "tmc", "n_rows") == [("a", 2), ("b", 1), ("b", 1)]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("n_rows", [1_000, 4_000])
def test_partition_size_stays_bounded_as_distinct_rows_increase(
    spark, lake, monkeypatch, n_rows
):
    monkeypatch.setattr(execution, "_ROWS_PER_PART", 100)
    monkeypatch.setattr(execution, "_MIN_PARTS", 1)
    lake.chain([make_segment(str(i)) for i in range(n_rows)])
    result = JOBS["comparable_rows"](spark, lake.write())

    partition_sizes = [
        size for _, size in rows(result.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == n_rows and max(partition_sizes) < 150


def test_duplicate_counts_handle_oversized_partitions_and_equivalent_floats(spark):
    values = "'a', 0D, 'a', double('-0.0'), 'a', double('NaN'), 'a', -double('NaN'), NULL, NULL"
    duplicates_df = spark.range(0, 500, 1, 5).selectExpr(
        f"stack(5, {values}) AS (`the.road`, miles)"
    )
    # Make every partition exceed the AQE advisory size; splitting one would give partial counts.
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(setting, "16")
    try:
        counts = rows(
            execution.count_row_occurrences(duplicates_df), "`the.road`", "n_rows"
        )
    finally:
        spark.conf.unset(setting)
    assert counts == [(None, 500), ("a", 1000), ("a", 1000)]
