"""Resample sources to target mixture weights using entropy balancing.

Every document starts with a sampling rate of 1. The rates that meet each source's target word count
while minimising relative entropy to that baseline are ``min(max_copies, exp(tilt * size))``, with
one exponential tilt parameter per source (Hainmueller, "Entropy balancing for causal effects",
2012). Rates change most for long documents, so few documents need to be dropped or duplicated. The
tilts minimise a convex dual whose gradient is the expected word count minus the target. They are
solved with Newton's method, using one distributed aggregation per iteration.

Entropy can also be weighted per word instead of per document, or anywhere in between. The tilt then
applies to ``size ** length_bias`` (the ``lever`` column); at 0, each source keeps its document
length distribution.

Rates are then rounded to integer copy counts. Each document gets a random priority for rounding up,
and per-source priority cutoffs keep the sampled word count close to the target. Only per-source
aggregates are shuffled, never the documents; the tilts and cutoffs are broadcast.
"""

import itertools
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    expr,
    floor,
    get,
    lit,
    log2,
    regexp_count,
    shiftrightunsigned,
    when,
    xxhash64,
)

from milepost.llm.frames import (
    WORD_PATTERN,
    collect_at_most,
    lengths_to_offsets,
    unwrap_rows,
    sanitize_text,
    wrap_rows,
    wrapped_column,
)
from milepost.operators.execution import materialize

Weights = Mapping[str | None, float] | Sequence[float]

MAX_COPIES = 3
MAX_SOURCES = 100_000
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100
# For rounding, documents are bucketed by the bit length of their word count.
_N_SIZE_CLASSES = 32
_N_PRIORITIES = 256
_OUTPUT_COLUMNS = ("size", "source_size", "target", "rate", "copies", "taken")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    length_bias: float = 1.0,
) -> DataFrame:
    """Add each row's copy count for a mix that targets the input's total word count.

    Results are deterministic regardless of partitioning. Rows with the same id and text get the
    same copy count. A text with no words has size 0 and keeps one copy. Empty input returns an
    empty result.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and ``source``. Null is treated as its own source.
            More than ``MAX_SOURCES`` sources raises an error.
        weights: Mapping from source to weight, with missing sources defaulting to 0, or a sequence
            that is cycled over the sources sorted by name, nulls last.
        max_copies: Maximum copies per document. Each target is capped at this multiple of the
            source's size, and the excess is redistributed to the other sources by weight.
        length_bias: Between 0 and 1. At 1, long documents are dropped first when downsampling and
            duplicated first when upsampling. At 0, the sampling rate is independent of length.

    Returns:
        The input rows with ``size`` (word count), ``source_size``, ``target`` (per source),
        ``rate``, ``copies`` and ``taken`` (word count across all copies).
    """
    return unwrap_rows(
        _build_plan(docs, weights, max_copies, seed, length_bias), _OUTPUT_COLUMNS
    )


def resample_sources(
    docs: DataFrame,
    weights: Weights,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    length_bias: float = 1.0,
) -> DataFrame:
    """Return the input rows, each replicated according to its copy count from ``plan_mix``."""
    plan_df = _build_plan(docs, weights, max_copies, seed, length_bias)
    return plan_df.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def allocate_word_budget(
    sizes: np.ndarray, weights: np.ndarray, max_copies: int
) -> np.ndarray:
    """Allocate the total word count by weight, capping each source at ``max_copies * size``."""
    limits = max_copies * sizes.astype(float)
    targets = np.zeros(len(sizes))
    is_active = weights > 0
    while is_active.any():
        remaining = sizes.sum() - targets[~is_active].sum()
        targets[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        exceeds_limit = targets > limits
        if not exceeds_limit.any():
            break
        targets[exceeds_limit] = limits[exceeds_limit]
        is_active &= ~exceeds_limit
    return targets


def _build_plan(
    docs: DataFrame, weights: Weights, max_copies: int, seed: int, length_bias: float
) -> DataFrame:
    if max_copies < 1:
        raise ValueError("max_copies must be at least 1.")
    if not 0 <= length_bias <= 1:
        raise ValueError("length_bias must lie between 0 and 1.")
    text = sanitize_text(wrapped_column("text"))
    hash_bits = shiftrightunsigned(
        xxhash64(lit(seed), wrapped_column("doc_id"), text), 12
    )
    rows_df = wrap_rows(docs).select(
        "row",
        wrapped_column("source").cast("string").alias("source"),
        regexp_count(text, lit(WORD_PATTERN)).cast("long").alias("size"),
        ((hash_bits + 0.5) / 2**52).alias("draw"),
    )
    sizes_df = materialize(rows_df.drop("row"))
    histogram = materialize(
        sizes_df.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    length_factor = when(col("size") > 0, F.pow("size", length_bias)).otherwise(0)
    rows_df, sizes_df, histogram = (
        df.withColumn("lever", length_factor) for df in (rows_df, sizes_df, histogram)
    )

    sources = _compute_source_targets(histogram, weights, max_copies)
    sources = sources.append_column(
        "tilt", [_solve_tilts(histogram, sources, max_copies)]
    )
    sizes_df, rows_df = (
        _with_priorities(_with_rates(df, sources, max_copies))
        for df in (sizes_df, rows_df)
    )
    plan_df = _join_sources(rows_df, _compute_priority_cutoffs(sizes_df))
    rounds_up = col("priority") < get("cut_offs", "size_class")
    copies = (floor("rate") + when(rounds_up, 1).otherwise(0)).cast("int")
    return plan_df.withColumns({"copies": copies, "taken": copies * col("size")})


def _compute_source_targets(
    histogram: DataFrame, weights: Weights, max_copies: int
) -> pa.Table:
    """Return each source's ``position``, ``source_size``, ``least_lever`` (> 0) and ``target``."""
    totals_df = histogram.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        expr("coalesce(min(nullif(lever, 0)), 1) AS least_lever"),
    )
    sources = collect_at_most(totals_df, MAX_SOURCES, "sources").sort_by("source")
    if isinstance(weights, Mapping):
        weights = [weights.get(source, 0) for source in sources["source"].to_pylist()]
    weights = np.fromiter(itertools.cycle(weights), float, sources.num_rows)
    if not np.all(np.isfinite(weights) & (weights >= 0)):
        raise ValueError("Weights must be finite and not negative.")
    targets = allocate_word_budget(
        sources["source_size"].to_numpy(), weights, max_copies
    )
    sources = sources.append_column("position", [np.arange(sources.num_rows)])
    return sources.append_column("target", [targets])


def _solve_tilts(
    histogram: DataFrame, sources: pa.Table, max_copies: int
) -> np.ndarray:
    """Minimise the dual for all sources at once using Newton's method with a bisection fallback."""
    sizes, min_length_factors, targets = (
        sources[name].to_numpy() for name in ("source_size", "least_lever", "target")
    )
    # The expected word count is near 0 at the lower bound; every rate is capped at the upper bound.
    low = np.log(_TOLERANCE / 2 / (sizes + 1)) / min_length_factors
    high = math.log(max_copies + 1) / min_length_factors
    tilts = np.select([targets == 0, targets == max_copies * sizes], [low, high], 0.0)
    for _ in range(_MAX_ITERATIONS):
        rates_df = _with_rates(
            histogram, sources.append_column("tilt", [tilts]), max_copies
        )
        sums = rates_df.groupBy("position").agg(
            expr("sum(words * rate) AS expected"),
            expr(f"sum(IF(rate < {max_copies}, words * rate * lever, 0)) AS curvature"),
        )
        sums = sums.toArrow().sort_by("position")
        # Round to float32 to mask differences caused by the summation order across tasks.
        expected, curvature = (
            sums[name].to_numpy().astype(np.float32).astype(float)
            for name in ("expected", "curvature")
        )
        converged = np.abs(expected - targets) <= _TOLERANCE * np.maximum(targets, 1)
        if converged.all():
            return tilts
        low = np.where(expected < targets, tilts, low)
        high = np.where(expected > targets, tilts, high)
        # Take the Newton step on the log word count, which is nearly linear in the tilt.
        with np.errstate(all="ignore"):
            next_tilts = tilts + np.log(targets / expected) * expected / curvature
        next_tilts = np.where(
            (low < next_tilts) & (next_tilts < high), next_tilts, (low + high) / 2
        )
        tilts = np.where(converged, tilts, next_tilts)
    raise RuntimeError(f"The tilts did not converge in {_MAX_ITERATIONS} steps.")


def _with_rates(rows: DataFrame, sources: pa.Table, max_copies: int) -> DataFrame:
    """Join the per-source parameters and add each row's sampling ``rate``."""
    joined_df = _join_sources(rows, rows.sparkSession.createDataFrame(sources))
    return joined_df.withColumn("rate", expr(f"least(exp(tilt * lever), {max_copies})"))


def _with_priorities(rates_df: DataFrame) -> DataFrame:
    """Add ``size_class`` and ``priority`` (null for integer rates). Lower values round up first.

    The priority is based on the odds ratio of the random draw to the rate's fractional part
    (Pareto sampling).
    """
    fraction, draw = col("rate") % 1, col("draw")
    pareto_score = (
        draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw))
    )
    return rates_df.withColumns(
        {
            "size_class": floor(log2("size")).cast("int"),
            "priority": when(
                fraction > _TOLERANCE, floor(pareto_score * _N_PRIORITIES)
            ),
        }
    )


def _join_sources(rows: DataFrame, per_source_df: DataFrame) -> DataFrame:
    """Left join a per-source lookup table, broadcast since it has at most ``MAX_SOURCES`` rows."""
    lookup_df = broadcast(per_source_df.withColumnRenamed("source", "key"))
    return rows.join(lookup_df, col("source").eqNullSafe(col("key")), "left").drop(
        "key"
    )


def _compute_priority_cutoffs(rates_df: DataFrame) -> DataFrame:
    """Compute the priority below which rates are rounded up, per source and size class."""
    cells = (
        rates_df.filter("priority IS NOT NULL")
        .groupBy("source", "size_class", "priority")
        .agg(F.sum("size").alias("words"), expr("sum(size * (rate % 1)) AS expected"))
    )
    # Each group has at most one row per size class and priority, regardless of document count.
    return cells.groupBy("source").applyInArrow(
        _compute_source_cutoffs, "source string, cut_offs array<int>"
    )


def _compute_source_cutoffs(cells: pa.Table) -> pa.Table:
    """Compute one source's cutoffs, carrying rounding error from longer to shorter documents."""
    cutoffs = np.zeros(_N_SIZE_CLASSES, np.int32)
    residual = 0.0
    sorted_cells = cells.sort_by(
        [("size_class", "descending"), ("priority", "ascending")]
    )
    for size_class, group in sorted_cells.to_pandas().groupby("size_class", sort=False):
        residual += round(group.expected.sum(), 2)
        cumulative_words = lengths_to_offsets(group.words.to_numpy())
        n_cells = np.abs(cumulative_words - residual).argmin()
        cutoffs[size_class] = group.priority.iloc[n_cells - 1] + 1 if n_cells else 0
        residual -= cumulative_words[n_cells]
    return pa.table({"source": cells["source"][:1], "cut_offs": [cutoffs]})
