"""Approximate statistics from mergeable sketches: one scan, shuffling only fixed-size summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    when,
    xxhash64,
)

from milepost.functions.values import finite_or_null, fingerprint
from milepost.model import STATE_YEAR
from milepost.operators.execution import materialize
from milepost.operators.stack import SnapshotStack

_DISTINCT_LG_K = 14  # Standard error of about 0.8%
_RANK_ACCURACY = 1000  # Rank error of at most 0.1%
_OVERLAP_LG_K = 12  # Standard error of about 0.01; exact up to 4,096 distinct rows
_SKETCHES_PER_BLOCK = 32  # At most 1 MB; a power of two, so a block never spans chains
_TRACKED_VALUES = 2000  # Count error of at most 0.1% of all values


def distinct_rollup(stack: SnapshotStack, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts with HyperLogLog by state and year, by state, and overall.

    Sketches are built once per state and year, then merged for the higher rollup levels.
    """
    # Hash the values first, because the sketch ignores empty strings.
    sketches = (
        hll_sketch_agg(when(isnotnull(name), xxhash64(name)), _DISTINCT_LG_K).alias(
            name
        )
        for name in columns
    )
    levels = ["column_name", *STATE_YEAR]
    return (
        stack.rows_of(stack.snapshots, ["data_year"])
        .groupBy(*STATE_YEAR)
        .agg(*sketches)
        .unpivot(STATE_YEAR, list(columns), "column_name", "sketch")
        .groupingSets([levels[:n] for n in (3, 2, 1)], *levels)
        .agg(
            expr("int(2 - bit_count(grouping_id())) AS depth"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"),
        )
        .select("depth", *STATE_YEAR, "column_name", "estimate")
    )


def compute_column_quantiles(
    stack: SnapshotStack, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of numeric columns per snapshot, ignoring non-finite values."""
    probabilities = [percentile / 100 for percentile in percentiles]

    def summarize_column(name: str) -> Column:
        value = finite_or_null(name).cast("double")
        values = percentile_approx(value, probabilities, _RANK_ACCURACY)
        return struct(count(value).alias("n_values"), values.alias("values")).alias(
            name
        )

    quantiles = (
        stack.rows_of(stack.snapshots)
        .groupBy("snapshot_id")
        .agg(*map(summarize_column, columns))
        .unpivot("snapshot_id", list(columns), "column_name", "summary")
        .selectExpr("*", "posexplode(summary.values) AS (position, estimate)")
        .select(
            "snapshot_id",
            "column_name",
            get(lit(list(percentiles)), "position").alias("pct"),
            "summary.n_values",
            "estimate",
        )
    )
    return stack.with_snapshot(quantiles)


def estimate_snapshot_similarity(stack: SnapshotStack) -> DataFrame:
    """Estimate the Jaccard similarity of distinct rows for every pair of snapshots in a chain.

    Each snapshot is reduced to one theta sketch, so rows are never compared directly. Sketches are
    shuffled in blocks and paired afterwards. Each block is joined by block number to itself and the
    earlier blocks of its chain, which distributes a long chain's comparisons across all tasks.
    """
    hashed = stack.rows_of(stack.snapshots).select(
        "snapshot_id", *fingerprint(stack.content_fields)
    )
    sketches = hashed.groupBy("snapshot_id").agg(
        theta_sketch_agg("hash_high", _OVERLAP_LG_K).alias("sketch")
    )
    blocks = materialize(
        stack.snapshots.join(sketches, "snapshot_id", "left")
        .groupBy(
            "state",
            expr(f"snapshot_id DIV {_SKETCHES_PER_BLOCK} AS block"),
            expr(
                f"(snapshot_id - chain_position) DIV {_SKETCHES_PER_BLOCK} AS first_block"
            ),
        )
        .agg(
            collect_list(struct("snapshot_id", "table_name", "sketch")).alias("members")
        )
    )
    replicated = blocks.selectExpr(
        "members AS own", "explode(sequence(first_block, block)) AS block"
    )
    pairs = (
        replicated.join(blocks, "block")
        .selectExpr("state", "members", "inline(own) AS (later_id, later_table, later)")
        .selectExpr("*", "inline(members) AS (earlier_id, earlier_table, earlier)")
        .filter("earlier_id < later_id")
    )
    jaccard = f"""theta_sketch_estimate(theta_intersection(earlier, later))
        / theta_sketch_estimate(theta_union(earlier, later, {_OVERLAP_LG_K}))"""
    return pairs.selectExpr(
        "state",
        "earlier_table",
        "later_table",
        f"IF(earlier <=> later, 1D, least(coalesce({jaccard}, 0D), 1D)) AS similarity",
    )


def find_frequent_values(
    stack: SnapshotStack, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of a string column within a state."""
    if not 0.005 <= min_share <= 1:
        raise ValueError(
            "min_share must lie between 0.005, well above the sketch error, and 1"
        )
    # At most 1 / min_share values can qualify. Add one because the sketch also counts null.
    n_candidates = int(1 / min_share) + 1
    summaries = (
        expr(
            f"""struct(
            count({name}) AS n_values,
            approx_top_k({name}, {n_candidates}, {_TRACKED_VALUES}) AS candidates) AS {name}"""
        )
        for name in columns
    )
    return (
        stack.rows_of(stack.snapshots, carry=[])
        .groupBy("state")
        .agg(*summaries)
        .unpivot("state", list(columns), "column_name", "summary")
        .selectExpr("*", "inline(summary.candidates) AS (column_value, estimate)")
        .select("state", "column_name", "column_value", "summary.n_values", "estimate")
        .filter(f"column_value IS NOT NULL AND estimate >= {min_share} * n_values")
    )
