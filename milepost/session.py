"""Configure the CLI's Spark session and the shared directory for temporary files."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Column lists are collected for many small groups; sort-based fallback at 128 is too early.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Versions repeat most rows, so files are small but costly to process; allow smaller splits.
    "spark.sql.files.openCostInBytes": "256k",
    # Streaming and iterative jobs rerun the same plans, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Late data is never dropped, so streaming state is unbounded and must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3_000_000


def build_session(
    app_name: str = "milepost", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Set resources through ``spark-submit``."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def limit_python_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about 3 MB, unless a size is already configured.

    Spark's default is 64 MB, and each task holds several off-heap copies of a batch. Rows are
    never split, so a single large row can exceed the limit.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and ensure it is used for checkpoints.

    Clusters must set ``spark.checkpoint.dir``. It is optional only in local mode, where a
    temporary directory is visible to every task.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="milepost-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory without creating it."""
    return f"{ensure_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
