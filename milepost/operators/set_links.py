"""Build edges that connect all sets whose Jaccard similarity meets a threshold.

Connecting similar sets takes far fewer edges than there are similar pairs. Three exact methods
generate them:

* Narrow sets enumerate the subsets they could share with a similar set. All sets with the same
  subset link to a single hub, so the cost is linear regardless of how many are similar.
* Wide sets have too many subsets to enumerate. Each is compared with sets that share one of its
  rarest names (prefix and position filtering; Xiao et al., "Efficient similarity joins for near
  duplicate detection", 2008), after each large group of near-duplicates is linked to one anchor.
* When even the rarest names are hot keys, sets are compared if they match exactly on two partitions
  of the name space (Arasu et al., "Efficient exact set-similarity joins", 2006).

Each set is a row with a numeric ``set_id``, distinct ``names`` and their count in ``width``.
"""

import itertools
import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, expr

from milepost.functions.values import FINGERPRINT_COLUMNS
from milepost.operators.execution import (
    materialize,
    materialize_with_metrics,
    repartition_small_scan,
    union_all,
)
from milepost.operators.joins import join_lookup

MAX_SUBSETS = 1200
HOT_KEY_THRESHOLD = 64
_SET_ID_BITS = 56
# Two sets with at most seven differences across nine partitions match on at least two of them.
_PARTS_PER_GROUP = 9
_SETS_PER_BLOCK = 1000
_POSTING_KEY = ["name", "width", "n_from_here"]


def link_similar_sets(
    sets: DataFrame,
    threshold: Fraction,
    max_subsets: int = MAX_SUBSETS,
    crowd_size: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return enough edges ``(a, b)`` between similar sets to connect every similar pair.

    A set is narrow if it has at most ``max_subsets`` candidate subsets. A name is a hot key if more
    than ``crowd_size`` sets are indexed under it. Both affect only performance, not connectivity.
    """
    if not 0 < threshold < 1:
        raise ValueError("The similarity must lie between 0 and 1")
    narrow_limit = _max_narrow_width(threshold, max_subsets)
    edges = _link_by_subsets(
        sets.filter(f"width <= {narrow_limit}"), threshold, narrow_limit
    )
    if widths := _get_wide_pair_widths(sets, threshold, narrow_limit):
        wide_sets = sets.filter(col("width").isin(widths))
        edges = edges.union(
            _link_by_rare_names(wide_sets, threshold, narrow_limit, crowd_size)
        )
    return edges


def _max_narrow_width(threshold: Fraction, max_subsets: int) -> int:
    def count_subsets(width: int) -> int:
        return sum(math.comb(width, k) for k in range(int(width * (1 - threshold)) + 1))

    return next(
        width for width in itertools.count() if count_subsets(width + 1) > max_subsets
    )


def _get_wide_pair_widths(
    sets: DataFrame, threshold: Fraction, narrow_limit: int
) -> list[int]:
    """Return the widths possible in a similar pair of distinct sets where at least one is wide."""
    n_sets = dict(sets.groupBy("width").count().collect())
    width_pairs = (
        (low, high)
        for low, high in itertools.combinations_with_replacement(sorted(n_sets), 2)
        if high > narrow_limit
        and low >= threshold * high
        and (low < high or n_sets[high] > 1)
    )
    return sorted(set(itertools.chain.from_iterable(width_pairs)))


def _link_by_subsets(sets: DataFrame, threshold: Fraction, max_width: int) -> DataFrame:
    """Link each set to its subsets' hubs when the two omit few enough names to be similar.

    The hub is the set that omits the fewest names, so any two sets that are similar through a
    subset are both similar to its hub. Subsets are keyed by the XOR of their names' 128-bit hashes.
    """
    name_hashes = [
        f"transform(names, name -> xxhash64({seed}, name)) AS {hash_column}_parts"
        for seed, hash_column in enumerate(FINGERPRINT_COLUMNS)
    ]
    set_hashes = [
        f"reduce({h}_parts, 0L, (sum, part) -> sum ^ part) AS {h}"
        for h in FINGERPRINT_COLUMNS
    ]
    subsets = (
        repartition_small_scan(sets)
        .selectExpr("set_id", "width", *name_hashes)
        .selectExpr("*", *set_hashes, "0 AS n_left_out", "width AS below")
    )
    # Each iteration omits one more name, at a lower index than the last; -1 omits nothing.
    can_omit_more = f"n_left_out < {_floor_fraction_sql('width', 1 - threshold)}"
    omit_indices = f"sequence(-1, IF({can_omit_more}, greatest(below - 1, -1), -1))"
    subset_hashes = {
        h: expr(f"{h} ^ coalesce(get({h}_parts, below), 0)")
        for h in FINGERPRINT_COLUMNS
    }
    for _ in range(int(max_width * (1 - threshold))):
        subsets = subsets.withColumn("below", explode(expr(omit_indices))).withColumns(
            {**subset_hashes, "n_left_out": expr("n_left_out + int(below >= 0)")}
        )

    packed_member = f"shiftleft(bigint(n_left_out), {_SET_ID_BITS}) + set_id"
    hubs = (
        subsets.groupBy(*FINGERPRINT_COLUMNS)
        .agg(expr(f"min({packed_member}) AS hub"), F.count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    max_omitted = _floor_fraction_sql("width - n_left_out", 1 / threshold - 1)
    return (
        join_lookup(subsets, hubs.drop("n_members"), FINGERPRINT_COLUMNS)
        .filter(f"n_left_out + shiftright(hub, {_SET_ID_BITS}) <= {max_omitted}")
        .selectExpr(f"hub % {2**_SET_ID_BITS} AS a", "set_id AS b")
        .distinct()
    )


def _link_by_rare_names(
    sets: DataFrame, threshold: Fraction, narrow_limit: int, crowd_size: int
) -> DataFrame:
    """Link similar pairs in which at least one set is wide.

    While a name is a hot key, its sets are compared with one anchor. Matches are linked to the
    anchor and removed from that name's postings. By the triangle inequality, only sets within twice
    the maximum Jaccard distance of the anchor can be similar to any of those matches.
    """
    postings = _build_prefix_index(sets, threshold)
    edges, candidates = [], []
    for seed in itertools.count():
        anchors = (
            postings.groupBy("name")
            .agg(F.count("*").alias("n"), expr(f"min_by(b, xxhash64(b, {seed})) AS a"))
            .filter(f"n > {crowd_size}")
        )
        anchor_pairs, metrics = materialize_with_metrics(
            _with_overlap(join_lookup(postings, anchors, ["name"]), sets),
            n_tested=F.count("*"),
            n_matched=expr(f"count_if(a != b AND {_meets_similarity_sql(threshold)})"),
        )
        if metrics["n_matched"] * crowd_size <= metrics["n_tested"]:
            break  # The remaining hot keys have no large group of near-duplicates.
        matched = anchor_pairs.filter(_meets_similarity_sql(threshold))
        near_matches = anchor_pairs.filter(
            f"NOT {_meets_similarity_sql(threshold)} AND {_meets_similarity_sql(2 * threshold - 1)}"
        )
        edges.append(matched.select("a", "b"))
        candidates.append(
            _find_candidate_pairs(near_matches, matched, threshold, narrow_limit)
        )
        postings = materialize(postings.join(matched, ["name", "b"], "left_anti"))

    if metrics["n_tested"]:
        hot_postings = anchor_pairs.select(*postings.columns)
        candidates.append(
            _find_hot_key_candidates(hot_postings, sets, threshold, narrow_limit)
        )
        postings = postings.join(hot_postings, ["name", "b"], "left_anti")
    candidates.append(
        _find_candidate_pairs(postings, postings, threshold, narrow_limit)
    )
    overlaps = _with_overlap(union_all(candidates).distinct(), sets)
    return union_all(
        [*edges, overlaps.filter(_meets_similarity_sql(threshold)).select("a", "b")]
    )


def _build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each set ``b`` by its prefix names, at least one of which any similar set must share.

    Names are ordered by ascending frequency; ``n_from_here`` counts the current and all later ones.
    """
    names = sets.selectExpr("set_id AS b", "width", "explode(names) AS name")
    position = "row_number() OVER (PARTITION BY b ORDER BY count, name) - 1"
    return materialize(
        join_lookup(names, names.groupBy("name").count(), ["name"])
        .withColumn("place", expr(position))
        .filter(f"count > 1 AND place <= {_floor_fraction_sql('width', 1 - threshold)}")
        .selectExpr("name", "b", "width", "width - place AS n_from_here")
    )


def _find_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold: Fraction, narrow_limit: int
) -> DataFrame:
    """Return pairs ``(a, b)`` that could be similar, given a name as their rarest shared one.

    This depends only on widths and positions, so those are joined first to prune impossible
    pairs before they are generated.
    """
    return _pairs_by_key(
        _build_probes(left, right, threshold, narrow_limit), right, _POSTING_KEY
    )


def _build_probes(
    left: DataFrame, right: DataFrame, threshold: Fraction, narrow_limit: int
) -> DataFrame:
    """Pair each left set ``a`` with every right posting key that it must probe."""
    left_key = ["name", "a_width", "a_from_here"]
    left = left.select(*_POSTING_KEY, "b").toDF(*left_key, "a")
    matching_keys = (
        left.select(*left_key)
        .distinct()
        .join(right.select(*_POSTING_KEY).distinct(), "name")
        .selectExpr(
            "*",
            "least(n_from_here, a_from_here) AS n_shared",
            "width + a_width AS n_both",
        )
        .filter(
            f"greatest(width, a_width) > {narrow_limit} AND {_meets_similarity_sql(threshold)}"
        )
    )
    return left.join(matching_keys, left_key).select("a", *_POSTING_KEY)


def _find_hot_key_candidates(
    hot_postings: DataFrame, sets: DataFrame, threshold: Fraction, narrow_limit: int
) -> DataFrame:
    """Return candidate pairs for hot keys, joining on name or signature, whichever yields fewer."""
    by_name = (
        materialize(_build_probes(hot_postings, hot_postings, threshold, narrow_limit)),
        hot_postings,
        _POSTING_KEY,
    )
    probe_ids = by_name[0].selectExpr("a AS set_id").distinct()
    signatures = materialize(
        _compute_signatures(sets.join(probe_ids, "set_id"), threshold)
    )
    by_signature = (
        signatures.filter("is_own").selectExpr("b AS a", "signature"),
        signatures,
        ["signature"],
    )
    probes, postings, key = min(
        by_name, by_signature, key=lambda plan: _count_join_pairs(*plan)
    )

    # Salt large buckets into blocks and replicate their probes to every block.
    block_counts = postings.groupBy(*key).agg(
        ceil(F.count("*") / _SETS_PER_BLOCK).alias("n_blocks")
    )
    probes, postings = (
        join_lookup(side, block_counts.filter("n_blocks > 1"), key, "left").fillna(
            1, ["n_blocks"]
        )
        for side in (probes, postings)
    )
    return _pairs_by_key(
        probes.withColumn("block", expr("explode(sequence(0, n_blocks - 1))")),
        postings.withColumn("block", expr("pmod(xxhash64(b), n_blocks)")),
        [*key, "block"],
    )


def _compute_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute signatures for each set ``b`` such that similar sets share at least one.

    A signature hashes the names in two partitions of a group. The narrower set of a pair determines
    how many groups guarantee one with at most seven differences, so each set gets signatures for
    its own group count (``is_own``) and for those of narrower candidates.
    """

    def group_count_sql(width: str) -> str:
        return f"int({_floor_fraction_sql(width, 1 / threshold - 1)} DIV {_PARTS_PER_GROUP - 1} + 1)"

    own_groups = group_count_sql("width")
    min_groups = group_count_sql(
        f"width - {_floor_fraction_sql('width', 1 - threshold)}"
    )
    n_parts = f"n_groups * {_PARTS_PER_GROUP}"
    part_hashes = f"""transform(sequence(0, {n_parts} - 1),
        part -> xxhash64(n_groups, part, filter(hashes, hash -> pmod(hash, {n_parts}) = part)))"""
    later_in_group = (
        f"slice(parts, i + 2, {_PARTS_PER_GROUP - 1} - i % {_PARTS_PER_GROUP})"
    )
    pair_hashes = f"transform(parts, (one, i) -> transform({later_in_group}, other -> one ^ other))"
    return (
        sets.withColumn(
            "hashes", expr("sort_array(transform(names, name -> xxhash64(name)))")
        )
        .withColumn("n_groups", expr(f"explode(sequence({min_groups}, {own_groups}))"))
        .selectExpr(
            "set_id AS b",
            f"n_groups = {own_groups} AS is_own",
            f"{part_hashes} AS parts",
        )
        .selectExpr("b", "is_own", f"explode(flatten({pair_hashes})) AS signature")
    )


def _count_join_pairs(asking: DataFrame, asked: DataFrame, key: list[str]) -> float:
    """Compute the cardinality of the join in ``_pairs_by_key`` without generating the pairs."""
    left, right = (side.groupBy(*key).count() for side in (asking, asked))
    key_counts = left.join(right.withColumnRenamed("count", "n_asked"), key)
    return key_counts.selectExpr("coalesce(sum(double(count) * n_asked), 0)").first()[0]


def _pairs_by_key(asking: DataFrame, asked: DataFrame, key: list[str]) -> DataFrame:
    return (
        asking.select(*key, "a")
        .join(asked.select(*key, "b"), key)
        .filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )


def _with_overlap(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``n_shared`` (intersection size) and ``n_both`` (sum of widths) to pairs ``(a, b)``."""
    columns = pairs.columns
    for side in ("a", "b"):
        pairs = pairs.join(
            sets.selectExpr(f"set_id AS {side}", f"names AS {side}_names"), side
        )
    return pairs.selectExpr(
        *columns,
        "size(array_intersect(a_names, b_names)) AS n_shared",
        "size(a_names) + size(b_names) AS n_both",
    )


def _meets_similarity_sql(threshold: Fraction) -> str:
    """Return SQL that tests the threshold on ``n_shared`` and ``n_both`` in exact integer math."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"(n_shared * {denominator}L >= (n_both - n_shared) * {numerator}L)"


def _floor_fraction_sql(count: str, fraction: Fraction) -> str:
    """Return SQL for ``floor(count * fraction)``."""
    return f"({count}) * {fraction.numerator}L DIV {fraction.denominator}"
