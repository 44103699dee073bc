import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from milepost.llm.token_counts import WordPieceCounter, count_tokens
from milepost.llm.vocabularies import read_wordpieces, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_documents_from_texts,
    generate_text,
)


def reference_token_count(
    word: bytes, pieces: set[bytes], max_piece_length: int = 130
) -> int:
    word, start, count = b" " + word, 0, 0
    while start < len(word):
        ends = range(min(start + max_piece_length, len(word)), start, -1)
        start, count = (
            next((end for end in ends if word[start:end] in pieces), None),
            count + 1,
        )
        if start is None:
            return 0
    return count


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.sets(st.from_regex(" ?[ab]{1,5}", fullmatch=True)), st.text("ab", min_size=1))
def test_automaton_count_equals_greedy_longest_match(pieces, word):
    for vocabulary in (pieces, pieces | {" a", " b", "a"}):
        encoded_pieces = set(map(str.encode, vocabulary))
        actual = WordPieceCounter(encoded_pieces).count(word.encode())
        assert actual == reference_token_count(word.encode(), encoded_pieces)


def test_counts_from_wordpiece_files_match_tokenizers_library(spark, tmp_path):
    pieces = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz", "#", "###"]
    hf_tokenizer = Tokenizer(
        models.WordPiece({piece: i for i, piece in enumerate(pieces)})
    )
    hf_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    hf_tokenizer.save(str(tmp_path / "pieces.json"))
    (tmp_path / "pieces.txt").write_text("\n".join(pieces))
    loaded_pieces = read_wordpieces(tmp_path / "pieces.txt")
    assert loaded_pieces == read_wordpieces(tmp_path / "pieces.json")

    texts = ["abcdz", "abcz", "abcd abcdx", " ## b ", ""]
    counts_df = count_tokens(
        make_documents_from_texts(spark, texts), WordPieceCounter(loaded_pieces)
    )
    actual = collect_ordered_by_id(counts_df, "n_words", "n_tokens", "n_unknown")
    assert actual == [(1, 4, 0), (1, 1, 1), (2, 2, 1), (2, 3, 1), (0, 0, 0)]
    assert [n_tokens for _, n_tokens, _ in actual] == [
        len(hf_tokenizer.encode(t).ids) for t in texts
    ]


def test_byte_level_vocabulary_tokenizes_any_text(spark):
    pieces = set(read_wordpieces(vocabulary_path("byte_bpe_50k.json")))
    assert pieces == set(read_wordpieces(vocabulary_path("byte_bpe_50k.tiktoken")))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 2000, "de"),
        "ab" * 10_000,
    ]
    words_per_doc = [(text or "").encode().split() for text in texts]

    counts_df = count_tokens(
        make_documents_from_texts(spark, texts), WordPieceCounter(pieces)
    )
    assert collect_ordered_by_id(counts_df, "n_words", "n_tokens", "n_unknown") == [
        (len(words), sum(reference_token_count(word, pieces) for word in words), 0)
        for words in words_per_doc
    ]


def test_rejects_vocabulary_with_end_of_word_markers():
    with pytest.raises(ValueError, match="starts of words"):
        read_wordpieces(vocabulary_path("word_bpe_49k.json"))
