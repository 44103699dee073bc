"""Link 64-bit codes within a small Hamming distance using multi-index hashing.

Codes are split into segments and indexed by each segment's value. Two nearby codes must be within
a smaller radius in at least one segment, so it is enough to probe each index with a small Hamming
ball around every value and then verify the full distance of the candidates (Norouzi, Punjani and
Fleet, "Fast search in Hamming space with multi-index hashing", 2012).

Skewed buckets are salted into blocks with separate join keys, and each task reduces its verified
edges to a spanning forest. A large cluster of near-duplicates is therefore spread across tasks and
never emits all of its pairs.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    posexplode,
    shiftrightunsigned,
)

from milepost.llm.frames import concat_ranges, slice_by_size
from milepost.operators.components import find_min_reachable_nodes
from milepost.operators.joins import join_lookup

BITS = 64
BLOCK_SIZE = 256
# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 100
# Maximum number of code pairs that a task compares, or buffers as edges, at a time.
_PAIRS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Segment:
    """A range of ``width`` bits at offset ``shift``, searched within a Hamming ``radius``."""

    shift: int
    width: int
    radius: int

    def value_of(self, code: Column) -> Column:
        """Extract this segment's bits from a code."""
        return shiftrightunsigned(code, self.shift).bitwiseAND((1 << self.width) - 1)

    def ball(self) -> list[int]:
        """Return the XOR masks that flip at most ``radius`` of the segment's bits."""
        bits = [1 << bit for bit in range(self.width)]
        return [
            sum(c)
            for n in range(self.radius + 1)
            for c in itertools.combinations(bits, n)
        ]

    def cost(self, n_codes: int) -> float:
        """Estimate the cost per code in candidate checks, assuming uniformly distributed codes."""
        n_probes = sum(math.comb(self.width, n) for n in range(self.radius + 1))
        return n_probes * (_PROBE_COST + n_codes / 2**self.width)


def split_segments(n_segments: int, max_distance: int) -> list[Segment]:
    """Build segments so that codes within ``max_distance`` are within the radius of at least one.

    Codes that exceed every radius differ in at least ``sum(radius + 1) = max_distance + 1`` bits.
    """
    if not 2 <= n_segments <= BITS or max_distance < 0:
        raise ValueError("There must be 2 to 64 segments, and a distance of 0 or more.")
    widths = [len(range(i, BITS, n_segments)) for i in range(n_segments)]
    radii = [len(range(i, max_distance + 1, n_segments)) - 1 for i in range(n_segments)]
    shifts = itertools.accumulate(widths, initial=0)
    return [
        segment
        for segment in map(Segment, shifts, widths, radii)
        if segment.radius >= 0
    ]


def plan_segments(n_codes: int, max_distance: int) -> list[Segment]:
    """Choose the cheaper of the three-segment and two-segment plans.

    Wider segments need more probes but produce fewer false positives. At distance 4, two segments
    become cheaper at about three billion codes. Both plans find the same matches.
    """
    plans = [split_segments(n_segments, max_distance) for n_segments in (3, 2)]
    return min(plans, key=lambda plan: sum(segment.cost(n_codes) for segment in plan))


def find_spanning_edges(
    codes: DataFrame,
    max_distance: int,
    segments: list[Segment],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` spanning each connected component of the similarity graph.

    Two codes are adjacent in that graph if their Hamming distance is at most ``max_distance``.

    Args:
        codes: One distinct, non-null ``code`` per row.
        segments: The result of ``split_segments`` or ``plan_segments`` for the same distance.
        block_size: Approximate maximum number of codes in each block of a bucket.
    """
    values = array(*(segment.value_of(col("code")) for segment in segments))
    entries = codes.select("code", posexplode(values).alias("segment", "value"))
    bucket_keys = ["segment", "value"]
    skewed_buckets = (
        entries.groupBy(*bucket_keys)
        .agg(ceil(count("*") / block_size).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    index_df = (
        join_lookup(entries, skewed_buckets, bucket_keys, "left")
        .groupBy(
            *bucket_keys, expr("pmod(xxhash64(code), coalesce(n_blocks, 1)) AS block")
        )
        .agg(
            collect_list("code").alias("codes"),
            bit_and("code").alias("set_in_all"),
            bit_or("code").alias("set_in_any"),
        )
    )

    # Probe only equal or higher (value, block) keys, so each pair of blocks is compared once.
    flip_masks = array(
        *(lit(np.array(segment.ball(), np.int64)) for segment in segments)
    )
    neighbours = (
        index_df.withColumnsRenamed({"codes": "probing", "block": "own_block"})
        .select(
            *bucket_keys,
            "probing",
            "own_block",
            explode(flip_masks[col("segment")]).alias("flips"),
        )
        .filter("value ^ flips >= value")
        .withColumn("value", expr("value ^ flips"))
    )
    probes = join_lookup(neighbours, skewed_buckets, bucket_keys, "left").selectExpr(
        *bucket_keys,
        "explode(sequence(IF(flips = 0, own_block, 0), coalesce(n_blocks, 1) - 1)) AS block",
        "probing",
    )

    # Bits shared by a whole block bound the distance, pruning most false positives in the join.
    lower_bound = "bit_count((set_in_all & ~code) | (code & ~set_in_any))"
    is_self_match = "code = set_in_all AND code = set_in_any"
    candidates = probes.join(index_df, [*bucket_keys, "block"]).filter(
        f"exists(probing, code -> {lower_bound} <= {max_distance} AND NOT ({is_self_match}))"
    )
    return candidates.select("probing", "codes").mapInArrow(
        partial(_verify_matches, max_distance=max_distance), "a bigint, b bigint"
    )


def _verify_matches(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    forest = np.empty((2, 0), np.int64)
    for batch in batches:
        for pairs in _generate_block_pairs(batch["probing"], batch["codes"]):
            distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            forest = _spanning_forest(
                np.hstack([forest, pairs[:, distances <= max_distance]])
            )
            if forest.shape[1] > _PAIRS_PER_BATCH:
                yield pa.record_batch(list(forest), ["a", "b"])
                forest = forest[:, :0]
    yield pa.record_batch(list(forest), ["a", "b"])


def _generate_block_pairs(
    left: pa.ListArray, right: pa.ListArray
) -> Iterator[np.ndarray]:
    """Yield the Cartesian product of each left block and its right block, in bounded batches."""
    left_codes = left.flatten().to_numpy()
    right_codes = right.values.to_numpy()
    block_ids = np.repeat(np.arange(len(left)), left.value_lengths())
    starts = right.offsets.to_numpy()[block_ids]
    sizes = right.value_lengths().to_numpy()[block_ids]
    for batch_slice in slice_by_size(sizes, _PAIRS_PER_BATCH):
        right_batch = right_codes[
            concat_ranges(starts[batch_slice], sizes[batch_slice])
        ]
        yield np.stack(
            [np.repeat(left_codes[batch_slice], sizes[batch_slice]), right_batch]
        )


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce each connected component to edges from its smallest code to every other member."""
    node_ids, codes = pd.factorize(edges.ravel(), sort=True)
    roots = codes[find_min_reachable_nodes(*np.split(node_ids, 2), len(codes))]
    return np.stack([roots, codes])[:, roots != codes]
