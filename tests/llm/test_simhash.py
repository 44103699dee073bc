import itertools
import random
import re

import pytest
import xxhash

from milepost.llm.hamming import split_segments, plan_segments, find_spanning_edges
from milepost.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    compute_simhash,
)
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_ordered_by_id,
    make_documents_from_texts,
    generate_text,
)
from tests.test_graphs import find_connected_components


def to_signed_int64(code: int) -> int:
    return code - 2**64 if code >= 2**63 else code


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def test_fingerprints_match_reference():
    rng = random.Random(1)
    for text in [
        *EDGE_CASE_TEXTS,
        "a " * 70_000,
        *(generate_text(rng, n) for n in (1, 3, 4, 5, 6, 200)),
    ]:
        assert compute_simhash((text or "").encode()) == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("n_segments", "max_distance", "block_size"),
    [(3, 4, 256), (3, 4, 8), (2, 4, 256), (3, 1, 8)],
)
def test_spanning_edges_give_same_components_as_all_pairs_comparison(
    spark, n_segments, max_distance, block_size
):
    rng, codes = random.Random(2), {0, 2**63, 2**64 - 1}
    for n_flips in [1, 2, 3, 4, 4, 4, 5, 6] * 25:
        code = rng.getrandbits(64)
        codes |= {code, code ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))}
    variable_bits = rng.sample(range(64), 20)
    codes |= {
        code ^ sum(1 << bit for bit in rng.sample(variable_bits, 6)) for _ in range(300)
    }
    codes = list(map(to_signed_int64, codes))

    codes_df = spark.createDataFrame([(code,) for code in codes], "code long").coalesce(
        2
    )
    segments = split_segments(n_segments, max_distance)
    edges = rows(find_spanning_edges(codes_df, max_distance, segments, block_size))
    near_pairs = (
        pair
        for pair in itertools.combinations(codes, 2)
        if hamming_distance(*pair) <= max_distance
    )
    assert find_connected_components(codes, edges) == find_connected_components(
        codes, near_pairs
    )


def test_dense_component_yields_few_edges(spark):
    edges = rows(
        find_spanning_edges(spark.range(4096).toDF("code"), 4, split_segments(3, 4))
    )
    assert len(edges) < 10 * 4096
    assert len(find_connected_components(range(4096), edges)[0]) == 4096


def test_segments_widen_as_the_corpus_grows():
    assert [(s.width, s.radius) for s in plan_segments(10**6, 4)] == [
        (22, 1),
        (21, 1),
        (21, 0),
    ]
    assert [(s.width, s.radius) for s in plan_segments(10**11, 4)] == [(32, 2), (32, 1)]


def test_near_duplicate_components_match_brute_force(spark):
    rng = random.Random(3)
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(8):
        words = generate_text(rng, 400).split()
        for _ in range(8):
            texts.append(" ".join(words))
            words[rng.randrange(400)] = "changed"
    texts.append(texts[-1].upper())
    fingerprints = list(map(reference_fingerprint, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    near_pairs = (
        (a, b)
        for a, b in pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    )
    components = find_connected_components(range(len(texts)), near_pairs)
    component_ids = [min(component) for component in components.values()]
    assert any(
        hamming_distance(fingerprints[n], fingerprints[min_id]) > 4
        for n, min_id in enumerate(component_ids)
    )

    docs = make_documents_from_texts(spark, texts)
    actual = collect_ordered_by_id(
        find_near_duplicates(docs), "fingerprint", "component_id"
    )
    assert actual == list(zip(fingerprints, component_ids))
    assert collect_ordered_by_id(drop_near_duplicates(docs), "doc_id") == sorted(
        set(component_ids)
    )


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    input_rows = [(7, "a"), (7, "a"), (None, "A"), (None, "b"), (None, "b")]
    input_rows += [(7, "c"), (3, "C"), (7, "d")]
    deduplicated_rows = rows(
        drop_near_duplicates(make_documents(spark, input_rows)), "doc_id", "text"
    )
    assert deduplicated_rows == [(None, "b"), (3, "C"), (7, "a"), (7, "d")]
