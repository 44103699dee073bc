"""Tests for the quality rules. All texts are synthetic, and most are deliberately low quality."""

import random
import re
from collections import Counter

import pytest

from milepost.llm.quality import Rule, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_documents_from_texts,
    generate_text,
)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a\n", "b ", "b\n", "#😀 ", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(150)]
    long_text = generate_text(rng, 60_000)
    texts += [*EDGE_CASE_TEXTS, "x " * 8, "x " * 9, f"{long_text}\n{long_text[:5000]}"]
    actual = collect_ordered_by_id(
        apply_quality_rules(make_documents_from_texts(spark, texts)), *COUNTS
    )
    assert actual == [reference_counts(text or "") for text in texts]


def test_each_rule_flags_only_its_own_violation(spark):
    rng = random.Random(2)
    lines = [f"the {generate_text(rng, 5)}" for _ in range(8)]
    clean_text = "\n".join(lines)
    violations = {
        "n_words": lines[0],
        "mean_word_length": f"{clean_text} {'x' * 600}",
        "symbol_ratio": clean_text.replace("\n", "#\n"),
        "letter_ratio": f"{clean_text} {'1' * 200}",
        "capital_ratio": clean_text.upper(),
        "stop_word_ratio": generate_text(rng, 40, "fi"),
        "repeat_word_ratio": f"{clean_text} {clean_text}".replace("\n", " "),
        "dup_line_ratio": " ".join(lines) + "\nmore" * 5,
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": clean_text.replace("\n", "...\n"),
    }
    result = apply_quality_rules(
        make_documents_from_texts(spark, [clean_text, *violations.values()])
    )
    assert collect_ordered_by_id(result, "failed_rules", "kept") == [
        ([], True),
        *(([r], False) for r in violations),
    ]


def test_thresholds_are_inclusive_and_configurable(spark):
    docs = make_documents_from_texts(spark, [None, "a", "a b", "a b c"])
    rules = [Rule("n_words", low=1, high=2)]
    assert collect_ordered_by_id(apply_quality_rules(docs, rules), "kept") == [
        False,
        True,
        True,
        False,
    ]
    assert collect_ordered_by_id(apply_quality_rules(docs, []), "kept") == [True] * 4
    with pytest.raises(ValueError, match="no measure named beauty"):
        apply_quality_rules(docs, [Rule("beauty", low=1)])


def test_quality_filter_splits_words_once_without_python_udf_or_shuffle(spark, capsys):
    docs = spark.range(5).selectExpr("string(id) AS text")
    apply_quality_rules(docs).filter("kept").explain("formatted")
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1
