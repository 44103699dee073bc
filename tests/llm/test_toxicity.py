"""Tests for the toxicity classifier. The insults are made-up words."""

import itertools
import random
import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from milepost.llm import toxicity
from tests.llm.corpus import (
    make_documents,
    collect_ordered_by_id,
    make_documents_from_texts,
    generate_text,
)

INSULTS = ["grobnik", "zilchwad", "mukfuz", "blorp"]


def generate_toxic_text(pick: random.Random, n_words: int) -> str:
    words = [
        *generate_text(pick, n_words).split(),
        *pick.choices(INSULTS, k=2 + n_words // 50),
    ]
    return " ".join(pick.sample(words, len(words)))


def generate_corpus(seed: int, size: int) -> list[str]:
    """Generate a corpus in which every fifth text is toxic."""
    rng = random.Random(seed)
    return [
        (generate_text if n % 5 else generate_toxic_text)(rng, rng.randint(10, 300))
        for n in range(size)
    ]


@pytest.fixture(scope="module")
def model(spark):
    # Only a quarter of the toxic documents are labelled positive; the rest are unlabelled.
    positive_ids = spark.range(0, 1000, 20).toDF("doc_id")
    return toxicity.fit_toxicity_model(
        make_documents_from_texts(spark, generate_corpus(1, 1000)),
        positive_ids,
        prior=0.2,
    )


def test_classifies_unseen_documents(spark, model):
    scores = collect_ordered_by_id(
        toxicity.score_toxicity(
            make_documents_from_texts(spark, generate_corpus(2, 500)), model
        ),
        "score",
    )
    is_correct = [(score >= 0.5) == (n % 5 == 0) for n, score in enumerate(scores)]
    assert np.mean(is_correct[::5]) >= 0.95 and np.mean(is_correct) >= 0.98


def test_detects_toxicity_despite_case_suffixes_and_long_clean_text(model):
    clean_text = generate_text(random.Random(3), 200_000)
    toxic_text = "GROBNIKS!! Zilchwaddy, mukfuz... blorp"
    (scores,) = model.score(
        pa.array(["", "?!", clean_text, toxic_text, f"{clean_text} {toxic_text}"])
    )
    assert (scores >= 0.5).tolist() == [False, False, False, True, True]
    assert 0 <= scores[0] == scores[1] == scores.min()


def test_score_is_independent_of_toxic_passage_position(model):
    texts = [" ".join(["the"] * n + INSULTS + ["the"] * (5000 - n)) for n in range(205)]
    (scores,) = model.score(pa.array(texts))
    assert scores.min() == scores.max() >= 0.5


def test_max_passage_weight_matches_brute_force():
    rng = random.Random(5)
    vocabulary = [a + b for a in "abcdefghijkl" for b in "mnopqrstuvwx"]
    weights = {word: rng.random() for word in vocabulary[:60]}
    terms = pd.Index(toxicity.Occurrences.in_texts(pa.array(list(weights))).terms)
    texts = [rng.choices(vocabulary, k=n) for n in (0, 1, 99, 0, 100, 101, 700, 3, 0)]
    occurrences = toxicity.Occurrences.in_texts(pa.array(map(" ".join, texts))).among(
        terms
    )

    def reference_max_weight(words: list[str]) -> float:
        passages = (set(words[start : start + 100]) for start in range(len(words) + 1))
        return max(
            sum(weights.get(word, 0) for word in passage) for passage in passages
        )

    max_weights = occurrences.heaviest_passages(np.array(list(weights.values())))
    assert max_weights == pytest.approx(list(map(reference_max_weight, texts)))


def test_model_respects_max_terms_and_is_independent_of_partitioning(spark):
    docs = make_documents_from_texts(spark, generate_corpus(1, 1000))
    positive_ids = spark.range(0, 1000, 5).toDF("doc_id")
    limits = {"max_toxic": 40, "block_size": 300, "max_terms": 7}
    model_a, model_b = (
        toxicity.fit_toxicity_model(docs.repartition(n), positive_ids, 0.2, **limits)
        for n in (1, 3)
    )
    assert len(model_a.terms) == 7 and list(model_a.terms) == list(model_b.terms)
    assert model_a.weights.tolist() == model_b.weights.tolist()


def test_block_averaged_model_is_accurate_despite_heavily_duplicated_row(spark):
    texts = generate_corpus(1, 2000)
    docs = make_documents(spark, [*enumerate(texts), *[(1, texts[1])] * 1000])
    positive_ids = spark.range(0, 2000, 20).toDF("doc_id")
    model = toxicity.fit_toxicity_model(docs, positive_ids, prior=0.2, block_size=500)
    (scores,) = model.score(pa.array(generate_corpus(2, 500)))
    is_correct = (scores >= 0.5) == (np.arange(500) % 5 == 0)
    assert np.mean(is_correct[::5]) >= 0.95 and np.mean(is_correct) >= 0.98


def test_any_single_unlabelled_document_affects_model_weights(spark):
    texts = generate_corpus(1, 300)
    positive_ids = spark.range(0, 300, 10).toDF("doc_id")

    def fit_weights_with_toxic_doc(doc_id: int | None) -> tuple:
        modified_texts = [
            " ".join(INSULTS) if n == doc_id else text for n, text in enumerate(texts)
        ]
        model = toxicity.fit_toxicity_model(
            make_documents_from_texts(spark, modified_texts),
            positive_ids,
            0.2,
            block_size=60,
        )
        return tuple(model.weights)

    assert (
        len({fit_weights_with_toxic_doc(doc_id) for doc_id in (None, 1, 152, 299)}) == 4
    )


def test_learns_rare_insult_among_many_higher_density_terms(spark):
    words = [
        "".join(letters)
        for letters in itertools.product(string.ascii_lowercase, repeat=3)
    ]
    words = [f"{prefix}{word}ness" for prefix in "ab" for word in words][:22_000]
    # Each of these 110,000 terms occurs in five labelled positives; the insult occurs in only four.
    texts = [" ".join(words[n : n + 100]) for n in range(0, len(words), 100)] * 50
    texts[:4] = ["blorp"] * 4
    positive_ids = spark.range(1104).toDF("doc_id")
    model = toxicity.fit_toxicity_model(
        make_documents_from_texts(spark, texts), positive_ids, prior=0.1
    )
    assert set(model.terms) == set(
        toxicity.Occurrences.in_texts(pa.array(["blorp"])).terms
    )
    assert model.weights.min() > 0


def test_densities_are_summed_over_all_texts(spark):
    docs = make_documents_from_texts(spark, ["ab", "AB ab", "ab " + "c " * 399, ""])
    totals = dict(toxicity.sum_term_densities(docs).collect())
    assert sorted(totals.values()) == [1, 2.25]
    rarest_term = min(totals, key=totals.get)
    assert dict(
        toxicity.sum_term_densities(docs, pd.Index([rarest_term, 0])).collect()
    ) == {rarest_term: 1}


def test_estimated_risk_on_clean_text_stays_non_negative():
    # Each labelled positive has a unique term, so an unconstrained model would memorise them.
    toxic = toxicity.TermDensityMatrix(20, np.arange(20), np.arange(20), np.ones(20))
    unlabelled = toxicity.TermDensityMatrix(100, np.arange(0), np.arange(0), np.ones(0))
    weights, bias = toxicity.minimise_risk(toxic, unlabelled, prior=0.3, n_terms=20)
    mean_toxic_score = np.mean(1 / (1 + np.exp(-bias - weights)))
    unlabelled_score = 1 / (1 + np.exp(-bias))
    assert unlabelled_score - 0.3 * mean_toxic_score > -0.05


def test_flags_nothing_as_toxic_without_labelled_positives(spark):
    docs = make_documents_from_texts(spark, generate_corpus(4, 20))
    unmatched_ids = spark.range(900, 901).toDF("doc_id")
    model = toxicity.fit_toxicity_model(docs, unmatched_ids, prior=0.9)
    assert (
        max(collect_ordered_by_id(toxicity.score_toxicity(docs, model), "score")) < 0.5
    )
