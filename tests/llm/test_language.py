import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm import language
from tests.llm.corpus import (
    make_documents,
    collect_ordered_by_id,
    make_documents_from_texts,
    generate_text,
)

TRAINED_LANGUAGES = ["de", "en", "ru"]


def make_training_rows(n_per_language: int = 60) -> list[tuple]:
    rng = random.Random(1)
    return [
        (n, generate_text(rng, 80, lang), lang)
        for n, lang in enumerate(TRAINED_LANGUAGES * n_per_language)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    ignored_rows = [(-1, "no language", None), (-2, None, "xx"), (-3, "123", "xx")]
    return language.fit_language_identifier(
        make_documents(spark, make_training_rows() + ignored_rows)
    )


def reference_ngrams(text: str) -> list[str]:
    padded = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def reference_probability(counts: Counter, ngram: str) -> float:
    """Compute the interpolated Kneser-Ney probability directly from the formula."""
    if not ngram:
        return 2**-16
    lower_order_prob = reference_probability(
        Counter(gram[1:] for gram in counts), ngram[1:]
    )
    context_counts = [n for gram, n in counts.items() if gram[:-1] == ngram[:-1]]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_cross_entropies_match_reference(identifier):
    assert identifier.languages == TRAINED_LANGUAGES
    texts = ["Ther, 12 onan!", "x", "Schein стно"]
    actual, _ = identifier.cross_entropies(pa.array(texts))
    for column, lang in enumerate(TRAINED_LANGUAGES):
        training_texts = (
            text for _, text, label in make_training_rows() if label == lang
        )
        counts = Counter(
            ngram for text in training_texts for ngram in reference_ngrams(text)
        )
        bits = [
            [-math.log2(reference_probability(counts, g)) for g in reference_ngrams(t)]
            for t in texts
        ]
        assert actual[:, column] == pytest.approx(
            [np.mean(text_bits) for text_bits in bits]
        )


@pytest.mark.parametrize("context", ["the", "zzz", "sch"])
def test_conditional_probabilities_sum_to_one(identifier, context):
    packed_context = int.from_bytes(context.encode("utf-16-le"), "little")
    ngrams = np.arange(2**16, dtype=np.uint64) << 48 | packed_context
    for probabilities in language.compute_ngram_probabilities(
        identifier.models, ngrams
    ):
        assert probabilities.sum() == pytest.approx(1)


def test_identifies_unseen_texts_and_rejects_unknown_language(spark, identifier):
    rng = random.Random(2)
    labels = [*TRAINED_LANGUAGES, "fi"] * 25
    docs = make_documents_from_texts(
        spark, [generate_text(rng, rng.randint(4, 200), lang) for lang in labels]
    )
    predictions_df = language.identify_languages(docs, identifier)
    actual = collect_ordered_by_id(predictions_df, "lang_pred", "rejected", "score")

    for lang, (predicted, rejected, score) in zip(labels, actual):
        assert rejected == (lang == "fi") == (score < 0.5)
        assert 0 <= score <= 1 and (
            predicted == lang or rejected and predicted in TRAINED_LANGUAGES
        )
    assert language.drop_rejected(docs, identifier).count() == 75


def test_scores_full_text_and_marks_text_without_letters_undetermined(
    spark, identifier
):
    rng = random.Random(3)
    texts = [
        None,
        "",
        "12 ?! ́",
        f"{generate_text(rng, 50_000)} {generate_text(rng, 150_000, 'de')}",
    ]
    predictions_df = language.identify_languages(
        make_documents_from_texts(spark, texts), identifier
    )
    assert collect_ordered_by_id(predictions_df, "lang_pred") == [
        "und",
        "und",
        "und",
        "de",
    ]
    assert (
        collect_ordered_by_id(predictions_df, "score", "rejected")[:3]
        == [(0, True)] * 3
    )


def test_models_respect_max_ngrams_and_ties_break_alphabetically(spark):
    relabelled_rows = [
        (n, text, "zz") for n, text, lang in make_training_rows(20) if lang == "de"
    ]
    docs = make_documents(spark, make_training_rows(20) + relabelled_rows)
    pruned = language.fit_language_identifier(docs, max_ngrams=800)
    assert all(0 < len(model.shares[4].hashes) <= 200 for model in pruned.models)
    texts = pa.array(
        [generate_text(random.Random(4), 50, lang) for lang in TRAINED_LANGUAGES]
    )
    assert list(pruned.identify(texts)[0]) == TRAINED_LANGUAGES


def test_pruned_model_uses_full_counts_and_preserves_probability_mass(
    spark, identifier
):
    pruned = language.fit_language_identifier(
        make_documents(spark, make_training_rows()), max_ngrams=900
    )
    packed_context = int.from_bytes("tio".encode("utf-16-le"), "little")
    ngrams = np.arange(2**16, dtype=np.uint64) << 48 | packed_context
    for pruned_model, full_model in zip(pruned.models, identifier.models, strict=True):
        assert len(pruned_model.shares[4].hashes) < len(full_model.shares[4].hashes)
        assert sum(len(shares.hashes) for shares in pruned_model.shares.values()) <= 300
        for order, shares in pruned_model.shares.items():
            assert shares.values == pytest.approx(
                full_model.shares[order].get(shares.hashes, -1)
            )
        assert next(
            language.compute_ngram_probabilities([pruned_model], ngrams)
        ).sum() == pytest.approx(1)


@pytest.mark.parametrize("max_ngrams", [4000, 10_000])
def test_rare_labels_use_only_the_ngram_budget_they_need(spark, identifier, max_ngrams):
    def get_model_sizes(fitted: language.LanguageIdentifier) -> list[int]:
        return [
            sum(len(shares.hashes) for shares in model.shares.values())
            for model in fitted.models
        ]

    docs = make_documents(
        spark, make_training_rows() + [(n, "q", f"stray{n}") for n in range(200)]
    )
    noisy_identifier = language.fit_language_identifier(docs, max_ngrams=max_ngrams)
    main_sizes = get_model_sizes(noisy_identifier)[:3]
    rare_total = sum(get_model_sizes(noisy_identifier)[3:])
    assert sum(main_sizes) + rare_total <= max_ngrams and min(main_sizes) > 500
    assert (main_sizes == get_model_sizes(identifier)) == (max_ngrams == 10_000)

    rng = random.Random(6)
    labels = TRAINED_LANGUAGES * 50
    predicted, _, rejected, *_ = noisy_identifier.identify(
        pa.array([generate_text(rng, 5, lang) for lang in labels])
    )
    assert list(predicted) == labels and not rejected.any()


def test_backs_off_to_characters_when_all_higher_order_ngrams_are_rare(spark):
    rng = random.Random(5)
    characters = [chr(0x4E00 + n) for n in range(300)]
    held_out_text, *texts = ("".join(rng.choices(characters, k=3000)) for _ in range(6))
    docs = make_documents(
        spark, make_training_rows(20) + [(0, text, "zh") for text in texts]
    )
    pruned = language.fit_language_identifier(docs, max_ngrams=2000)
    predicted, _, rejected, *_ = pruned.identify(pa.array([held_out_text]))
    assert (predicted[0], rejected[0]) == ("zh", False)


def test_without_labels_predicts_undetermined_and_accepts_text_with_letters(spark):
    docs = make_documents_from_texts(spark, ["some text", None])
    predictions_df = language.identify_languages(
        docs, language.fit_language_identifier(docs)
    )
    assert collect_ordered_by_id(predictions_df, "lang_pred", "rejected") == [
        ("und", False),
        ("und", True),
    ]
