import itertools
import json
import random
import string
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from milepost.llm.bpe import (
    BytePairTokenizer,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from milepost.llm.merges import MergeTable
from milepost.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_ordered_by_id,
    make_documents_from_texts,
    generate_text,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[BytePairTokenizer, Tokenizer]:
    path = vocabulary_path(request.param)
    return BytePairTokenizer(path), Tokenizer.from_file(str(path))


def assert_same_encoding(tokenizer_pair, texts: list[str]):
    tokenizer, reference = tokenizer_pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    assert tokenizer.decode(encoded) == [
        reference.decode(ids, False) for ids in expected
    ]


def measure_round_trip_peak_bytes(
    tokenizer: BytePairTokenizer, texts: list[str]
) -> int:
    chunk = pa.array(texts, pa.string())
    tracemalloc.start()
    try:
        tokenizer.decode(tokenizer.encode(chunk))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def reference_bpe_merge(word: list[int], merges: list[tuple]) -> list[int]:
    for left, right, merged in merges:
        while (left, right) in (pairs := list(itertools.pairwise(word))):
            index = pairs.index((left, right))
            word = [*word[:index], merged, *word[index + 2 :]]
    return word


def test_encoding_matches_reference_for_prose_edge_cases_and_long_words(both):
    rng = random.Random(1)
    texts = [generate_text(rng, 2000, language).title() for language in SYLLABLES]
    texts += [
        texts[0].replace(" ", ""),
        "a" * 20_001,
        "=-" * 30,
        "ha" * 24,
        "x  \n\n  y  ",
    ]
    assert_same_encoding(both, [*texts, *EDGE_CASE_TEXTS[1:]])
    assert_same_encoding(both, [""])


def test_peak_memory_is_bounded_for_repeated_words(both):
    texts = ["to be or not to be " * 200] * 400
    assert measure_round_trip_peak_bytes(both[0], texts) < 8 * sum(map(len, texts))
    assert_same_encoding(both, texts)


def test_peak_memory_is_bounded_for_many_distinct_words(both):
    rng = random.Random(2)
    words = ("".join(rng.choices(string.ascii_lowercase, k=24)) for _ in range(40_000))
    texts = [
        " ".join(batch) + "<|endoftext|>" for batch in itertools.batched(words, 100)
    ]
    assert measure_round_trip_peak_bytes(both[0], texts) < 30 * sum(map(len, texts))
    assert_same_encoding(both, ["", *texts, ""])


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("abet '!1\nΣ̣́࣊Ɤ"), max_size=5))
def test_encoding_matches_reference_for_arbitrary_text(both, texts):
    assert_same_encoding(both, texts)


@pytest.mark.parametrize("seed", range(5))
def test_token_pair_is_compatible_iff_bpe_reproduces_it(seed):
    rng = random.Random(seed)
    token_symbols = [[0], [1]]
    merges = []
    while len(merges) < 25:
        left, right = (
            rng.randrange(rng.randrange(len(token_symbols)) + 1) for _ in range(2)
        )
        if token_symbols[left] + token_symbols[right] not in token_symbols:
            merges.append((left, right, len(token_symbols)))
            token_symbols.append(token_symbols[left] + token_symbols[right])
    table = MergeTable(np.array(merges), len(token_symbols))

    reachable_tokens = [
        t
        for t, symbols in enumerate(token_symbols)
        if reference_bpe_merge(symbols, merges) == [t]
    ]
    pairs = list(itertools.product(reachable_tokens, repeat=2))
    expected = [
        reference_bpe_merge(token_symbols[a] + token_symbols[b], merges) == [a, b]
        for a, b in pairs
    ]
    assert table.compatible(*np.array(pairs).T).tolist() == expected

    words = [rng.choices([0, 1], k=rng.randint(1, 70)) for _ in range(200)]
    tokens, _ = table.encode(
        np.concatenate(words), np.array([len(word) for word in words])
    )
    assert tokens.tolist() == [
        token for word in words for token in reference_bpe_merge(word, merges)
    ]


def test_merges_only_words_that_fail_compatibility_check(monkeypatch):
    table = MergeTable(np.array([(1, 2, 3), (0, 1, 4)]), 5)
    merged_starts = []
    monkeypatch.setattr(
        table,
        "_merge_short_words",
        lambda _, starts, *args: merged_starts.extend(starts),
    )
    table.encode(np.array([0, 1, 0, 0, 1, 2, 1, 2]), np.array([3, 3, 2]))
    assert merged_starts == [3]


def test_encodes_and_decodes_dataframes(spark, both):
    tokenizer, reference = both
    docs = make_documents_from_texts(spark, EDGE_CASE_TEXTS)
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    decoded = [reference.decode(ids, False) for ids in expected_ids]

    result = decode_tokens(encode_texts(docs, tokenizer), tokenizer)
    assert collect_ordered_by_id(result, "token_ids", "decoded") == list(
        zip(expected_ids, decoded)
    )
    assert collect_ordered_by_id(result, "n_tokens") == list(map(len, expected_ids))
    packed = [np.array(ids, "<u4").tobytes() for ids in expected_ids]
    result = encode_and_decode(docs, tokenizer)
    assert collect_ordered_by_id(result, "packed_ids", "decoded") == list(
        zip(packed, decoded)
    )


def test_decode_skips_null_and_unknown_ids(spark, both):
    rows = [(0, None), (1, []), (2, [None, -1, 64, 10**6])]
    encoded = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    assert collect_ordered_by_id(decode_tokens(encoded, both[0]), "decoded") == [
        "",
        "",
        "a",
    ]


def test_rejects_unsupported_config_that_would_change_token_ids(tmp_path):
    config = json.loads(vocabulary_path("byte_bpe_50k.json").read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="beyond plain"):
        BytePairTokenizer(tmp_path / "other.json")
    with pytest.raises(ValueError, match="after the merges of its parts"):
        MergeTable(np.array([(2, 0, 3), (0, 1, 2)]), 4)
