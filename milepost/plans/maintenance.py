"""Maintenance jobs for the catalog or any other table store."""

from pyspark.sql import DataFrame, SparkSession

from milepost.sources.store import TableStore

__all__ = ["compact_store"]


def compact_store(
    spark: SparkSession, store_dir: str, max_folders: int = 16
) -> DataFrame:
    """Compact tables that appends have fragmented across many folders, without changing any rows.

    Returns the superseded folders. They are not deleted, because readers may still be using an
    earlier commit.
    """
    store = TableStore(spark, store_dir)
    with store.commit() as change:
        for table in store.tables:
            if len(store.folders(table)) > max(max_folders, 1):
                change.replace(table, store.read(table).hint("rebalance"))
    return spark.createDataFrame(
        [(f,) for f in store.superseded_folders()], "folder string"
    )
