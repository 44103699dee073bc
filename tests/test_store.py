from types import SimpleNamespace

import pytest

from milepost.plans.maintenance import compact_store
from milepost.session import ensure_shared_folder
from milepost.sources.store import ConcurrentWriteError, TableStore
from tests.compare import rows
from tests.failures import fail_at_commit


def test_multi_table_commit_is_atomic(spark, location):
    with TableStore(spark, location).commit() as txn:
        txn.append("a", spark.range(2))
        txn.append("b", spark.range(3))
        txn.set_note("step", 1)
        assert not TableStore(spark, location).has("a")

    store = TableStore(spark, location)
    assert (store.read("a").count(), store.read("b").count(), store.note("step")) == (
        2,
        3,
        1,
    )
    assert txn.n_written == {"a": 2, "b": 3}


def test_failure_before_commit_leaves_store_unchanged(spark, location):
    TableStore(spark, location).publish("a", spark.range(2))
    with fail_at_commit(1):
        TableStore(spark, location).publish("a", spark.range(5))
    store = TableStore(spark, location)
    assert store.read("a").count() == 2 and store.superseded_folders() == []

    store.publish("a", spark.range(3))
    assert len(set(store.superseded_folders()) - set(store.folders("a"))) == 2


def test_earlier_commits_stay_readable(spark, location):
    store = TableStore(spark, location)
    first_version_df = store.publish("a", spark.range(2))
    store.publish("a", spark.range(5, 6))
    with store.commit() as txn:
        txn.append("a", spark.range(8, 9))

    assert rows(first_version_df) == rows(store.at(1).read("a")) == [(0,), (1,)]
    assert rows(store.read("a")) == [(5,), (8,)]
    assert rows(store.read_written("a")) == [(8,)]


def test_compaction_preserves_rows_and_returns_superseded_folders(spark, location):
    store = TableStore(spark, location)
    for start in range(3):
        with store.commit() as txn:
            txn.append("a", spark.range(start, start + 2))

    superseded = compact_store(spark, location, max_folders=2)
    compacted = TableStore(spark, location)
    assert (
        rows(compacted.read("a")) == rows(store.read("a"))
        and len(compacted.folders("a")) == 1
    )
    assert [folder for (folder,) in rows(superseded)] == store.folders("a")


def test_empty_append_does_not_create_commit(spark, location):
    store = TableStore(spark, location)
    store.publish("a", spark.range(2))
    with store.commit() as txn:
        txn.append("a", spark.range(0))
    assert TableStore(spark, location).version == 1


def test_stale_writer_raises_concurrent_write_error(spark, location):
    stale_writer = TableStore(spark, location)
    first_writer = TableStore(spark, location)
    first_writer.publish("a", spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.publish("a", spark.range(9))
    assert TableStore(spark, location).read("a").count() == 1


def test_append_rejects_schema_mismatch(spark, location):
    store = TableStore(spark, location)
    store.publish("a", spark.range(1))
    with pytest.raises(ValueError, match="holds"), store.commit() as txn:
        txn.append("a", spark.range(1).selectExpr("string(id) AS id"))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
