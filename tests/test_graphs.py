"""Test connected components and its three dependent jobs against in-memory implementations."""

import itertools
import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from milepost.operators import set_links
from milepost.operators.components import connected_components
from milepost.operators.schema_clusters import cluster_schemas
from milepost.operators.set_links import link_similar_sets
from milepost.plans.segments import network_components, segment_lineage
from milepost.sources.lake import Lake
from tests.compare import by_key, rows, run_sql
from tests.lakes import make_segment

START = ("start_lat", "start_lon")
END = ("end_lat", "end_lon")


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def group_by_shared_location(records, partition_columns, location_keys) -> dict:
    """Group ``(*partition values, tmc)`` nodes that share finite coordinates within a partition."""
    nodes = set()
    nodes_by_location = defaultdict(list)
    for row in records:
        node = (*(row[column] for column in partition_columns), row["tmc"])
        nodes.add(node)
        for coordinates in (
            tuple(row[column] for column in columns) for columns in location_keys
        ):
            if all(value is not None and math.isfinite(value) for value in coordinates):
                nodes_by_location[node[:-1], coordinates].append(node)
    return find_connected_components(
        nodes,
        (
            edge
            for colocated in nodes_by_location.values()
            for edge in itertools.pairwise(colocated)
        ),
    )


def brute_force_clusters(data_dir, min_similarity):
    relations = run_sql(data_dir, "FROM relations")
    columns = {
        (r["table_schema"], r["table_name"]): frozenset(r["names"]) for r in relations
    }
    similar_pairs = (
        (a, b)
        for a, b in itertools.combinations(columns, 2)
        if len(columns[a] & columns[b]) >= min_similarity * len(columns[a] | columns[b])
    )
    return sorted(
        (
            *table,
            *min(cluster),
            len(cluster),
            len({columns[member] for member in cluster}),
        )
        for table, cluster in find_connected_components(columns, similar_pairs).items()
    )


@pytest.mark.usefixtures("many_partitions")
def test_connects_path_and_star_graphs_across_small_chunks(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(3000), 3000)
    edges = [
        *itertools.pairwise(nodes[:1500]),
        *((nodes[1500], n) for n in nodes[1500:2500]),
    ]
    edges += [(rng.choice(nodes[2500:]), n) for n in nodes[2500:2800]]
    edge_rows = [("x", a, b) for a, b in edges] + [("y", nodes[0], nodes[2000])]
    edges_df = spark.createDataFrame(edge_rows, "scope string, a bigint, b bigint")

    actual = defaultdict(set)
    for scope, node, component in rows(
        connected_components(edges_df, 200), "scope", "node", "component"
    ):
        actual[scope, component].add((scope, node))
    scoped_edges = [((scope, a), (scope, b)) for scope, a, b in edge_rows]
    expected = find_connected_components(itertools.chain(*scoped_edges), scoped_edges)
    assert {frozenset(group) for group in actual.values()} == set(
        map(frozenset, expected.values())
    )


def test_network_components(spark, any_lake):
    latest_segments = run_sql(any_lake, "FROM latest_segments")
    components = group_by_shared_location(
        latest_segments, ["state", "data_year"], [START, END]
    )
    largest_components = {}
    for node, component in sorted(
        components.items(), key=lambda item: (-len(item[1]), item[0])
    ):
        largest_components.setdefault(node[:2], component)
    assert rows(network_components(spark, any_lake)) == sorted(
        (
            *node,
            min(component)[-1],
            len(component),
            component is largest_components[node[:2]],
        )
        for node, component in components.items()
    )


def test_segment_lineage(spark, any_lake):
    rows_with_tmc = run_sql(any_lake, "FROM download_rows WHERE tmc IS NOT NULL")
    years = defaultdict(list)
    for row in rows_with_tmc:
        years[row["state"], row["tmc"]].append(row["data_year"])
    assert rows(segment_lineage(spark, any_lake)) == sorted(
        (*node, min(component)[-1], len(component), min(years[node]), max(years[node]))
        for node, component in group_by_shared_location(
            rows_with_tmc, ["state"], [START + END]
        ).items()
    )


def test_lineage_links_transitively_by_tmc_and_endpoints_but_not_reversed_segments(
    spark, lake
):
    def make_segment_at(tmc, *coordinates):
        return make_segment(tmc, **dict(zip(START + END, coordinates)))

    lake.chain(
        [
            make_segment_at("c", 0.0, 1.0, 2.0, 3.0),
            make_segment_at("reversed", 2.0, 3.0, 0.0, 1.0),
        ],
        [
            make_segment_at("b", -0.0, 1.0, 2.0, 3.0),
            make_segment_at("y", math.nan, 1.0, 2.0, 3.0),
        ],
        [
            make_segment_at("b", 5.0, 1.0, 2.0, 3.0),
            make_segment_at("z", math.nan, 1.0, 2.0, 3.0),
        ],
        [make_segment_at("a", 5.0, 1.0, 2.0, 3.0)],
    )
    lineages = by_key(segment_lineage(spark, lake.write()), "tmc", "lineage_id")
    assert lineages == {
        "a": "a",
        "b": "a",
        "c": "a",
        "reversed": "reversed",
        "y": "y",
        "z": "z",
    }


@pytest.mark.parametrize(
    ("similarity", "tuning"),
    [
        (Fraction(4, 5), {}),
        (Fraction(4, 5), {"max_subsets": 1, "crowd_size": 12}),
        (Fraction(2, 3), {"max_subsets": 100}),
    ],
)
def test_both_clustering_strategies_match_brute_force_near_threshold(
    spark, lake, similarity, tuning
):
    rng = random.Random(11)
    column_pool = [f"c{n}" for n in range(90)]
    for family, width in enumerate(
        [4, 5, 8, 9, 12, 15, 16, 18, 19, 20, 21, 24, 25, 40] * 2
    ):
        base_columns = rng.sample(column_pool, width)
        for variant in range(8):
            retained_columns = rng.sample(
                base_columns, width - rng.randrange(width // 4 + 1)
            )
            added_columns = rng.sample(column_pool, rng.randrange(width // 5 + 2))
            lake.table(
                "ny",
                f"t{family}_{variant}",
                sorted({*retained_columns, *added_columns}),
            )

    expected = brute_force_clusters(lake.write(), similarity)
    assert len({row[3] for row in expected}) in range(30, 200)
    columns_df = Lake(spark, lake.write()).live_columns()
    assert rows(cluster_schemas(columns_df, similarity, **tuning)) == expected


@pytest.mark.parametrize("n_shared", [10, 40])
def test_near_duplicate_sets_are_connected_with_few_edges(spark, n_shared):
    names_expr = f"array_append(transform(sequence(1, {n_shared}), n -> 'c' || n), 'own' || id) AS names"
    sets_df = spark.range(2000).selectExpr(
        "id AS set_id", names_expr, f"{n_shared + 1} AS width"
    )
    edges = rows(link_similar_sets(sets_df, Fraction(4, 5)))
    assert len(edges) < 20 * 2000
    assert len(find_connected_components(range(2000), edges)[0]) == 2000


def test_sets_of_frequent_names_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(12)
    name_sets = [rng.sample(range(60), 30) for _ in range(3900)]
    name_sets += [
        sorted({*name_sets[n][n % 5 :], *rng.sample(range(60), 6)}) for n in range(100)
    ]
    records = [
        (n, [f"c{name}" for name in names], len(names))
        for n, names in enumerate(name_sets)
    ]
    sets_df = spark.createDataFrame(
        records, "set_id long, names array<string>, width int"
    ).coalesce(2)

    candidate_dfs = []
    original_join = set_links._pairs_by_key
    monkeypatch.setattr(
        set_links,
        "_pairs_by_key",
        lambda *a: candidate_dfs.append(original_join(*a)) or candidate_dfs[-1],
    )
    monkeypatch.setattr(set_links, "_SETS_PER_BLOCK", 10)
    edges = rows(link_similar_sets(sets_df, Fraction(4, 5)))
    assert sum(pairs_df.count() for pairs_df in candidate_dfs) < 0.1 * math.comb(
        4000, 2
    )

    bitmasks = [sum(1 << name for name in names) for names in name_sets]
    similar_pairs = (
        (a, b)
        for (a, mask_a), (b, mask_b) in itertools.combinations(enumerate(bitmasks), 2)
        if 5 * (mask_a & mask_b).bit_count() >= 4 * (mask_a | mask_b).bit_count()
    )
    assert len(edges) > 50 and find_connected_components(
        range(4000), edges
    ) == find_connected_components(range(4000), similar_pairs)


def test_similar_sets_of_any_size_share_a_signature(spark):
    rng, records = random.Random(13), []
    for width in range(4, 140):
        names = [f"{width}.{rng.random()}" for _ in range(width + width // 4)]
        records += [
            (2 * width, names[:width], width),
            (2 * width + 1, names, len(names)),
        ]
    sets_df = spark.createDataFrame(
        records, "set_id long, names array<string>, width int"
    )
    signatures_df = set_links._compute_signatures(sets_df, Fraction(4, 5))
    matched_df = (
        signatures_df.filter("is_own AND b % 2 = 0")
        .select("signature")
        .join(signatures_df, "signature")
    )
    assert matched_df.select("b").distinct().count() == len(records)
