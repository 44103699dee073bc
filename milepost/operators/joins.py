"""Joins between a large, possibly skewed DataFrame and a lookup table.

The lookup table's size is estimated first. A small table is broadcast, which avoids shuffling the
large side. Otherwise a shuffle join is used, with the hot keys salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    desc,
    expr,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from milepost.functions.values import row_hash, total
from milepost.operators.execution import materialize, materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.milepost.broadcastLimitBytes"
ROWS_PER_SALT_SETTING = "spark.milepost.rowsPerSalt"
_DEFAULTS = {
    BROADCAST_LIMIT_SETTING: 64 * 1024 * 1024,
    ROWS_PER_SALT_SETTING: 2_000_000,
}
# Per-row hash table overhead, excluding the values themselves.
_ROW_OVERHEAD_BYTES = 64
# Keys beyond this limit each hold at most 1 / _MAX_SALTED_KEYS of the rows and are not salted.
_MAX_SALTED_KEYS = 100_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Join a lookup table using a broadcast join if it is small enough, or else a salted join."""
    lookup, can_broadcast = materialize_lookup(lookup)
    if can_broadcast:
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how, costly)


def materialize_lookup(lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized lookup table and whether it is small enough to broadcast."""
    materialized, metrics = materialize_with_metrics(
        lookup, is_small=fits_broadcast(lookup, "*")
    )
    return materialized, metrics["is_small"]


def fits_broadcast(lookup: DataFrame, *columns: str) -> Column:
    """Return an aggregate that checks whether the given columns fit within the broadcast limit."""
    n_bytes = total(octet_length(to_json(struct(*columns))) + _ROW_OVERHEAD_BYTES)
    return n_bytes <= _get_int_setting(lookup, BROADCAST_LIMIT_SETTING)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Perform an inner or left join, salting each hot key in proportion to its row count.

    ``df`` is read twice, first only to count rows per key. Set ``costly`` to materialize it when it
    is expensive to recompute.
    """
    keys, df = list(keys), materialize(df) if costly else df
    hot_keys = broadcast(
        df.groupBy(*keys)
        .agg(
            ceil(count("*") / _get_int_setting(df, ROWS_PER_SALT_SETTING)).alias(
                "_n_salts"
            )
        )
        .filter("_n_salts > 1")
        .orderBy(desc("_n_salts"), *keys)
        .limit(_MAX_SALTED_KEYS)
    )
    # Unlike a random salt, a hash is stable across task retries. The partition ID spreads out
    # duplicate rows. Rows with a null join key never match, so they can take any salt.
    has_null_key = " OR ".join(f"`{key}` IS NULL" for key in keys)
    n_salts = expr(f"IF({has_null_key}, {2**31}, coalesce(_n_salts, 1))")
    hashed = df.withColumn("_salt", xxhash64(row_hash(df.schema), spark_partition_id()))
    salted = hashed.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod("_salt", n_salts)
    )
    replicated_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", expr("explode(sequence(0, coalesce(_n_salts, 1) - 1))")
    )
    joined = salted.drop("_n_salts").join(
        replicated_lookup.drop("_n_salts"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def _get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))
