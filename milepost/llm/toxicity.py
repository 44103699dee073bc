"""Toxicity classifier trained with positive-unlabelled (PU) learning.

The unlabelled data is a mixture of toxic and clean text with a known class prior, so the negative
risk can be estimated as the risk on unlabelled text minus the prior times the risk on toxic text.
A flexible model can overfit and drive this estimate below zero; non-negative PU learning takes a
gradient ascent step when that happens (Kiryo et al., "Positive-unlabeled learning with
non-negative risk estimator", 2017).

The model is linear in term densities. Terms are lower-cased words and their prefixes, which cover
inflected forms. A term's density is its number of occurrences per 100 words, capped at 1.

Only the labelled positives are sampled. Term counting and training use all documents: they are
partitioned into blocks of bounded size, one model is fitted per block, and the parameters are
averaged (Zhang, Duchi and Wainwright, "Communication-efficient algorithms for statistical
optimization", 2013). Raw text is never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, lit, log, pmod, xxhash64

from milepost.llm.frames import (
    add_text_columns,
    lengths_to_offsets,
    concat_ranges,
    chunk_texts,
    sanitize_text,
)
from milepost.llm.letters import SPACE, encode_letters
from milepost.operators.execution import materialize_with_count

_PASSAGE_WORDS = 100
# Some passages of a long text score high by chance, so single-passage evidence is divided by this.
_SINGLE_PASSAGE_PENALTY = 3
_STEM_LENGTHS = (4, 5, 6, 7)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A term is discriminative if it is significantly denser in toxic texts (G-test, p < 0.05) and the
# estimated fraction of texts containing it that are toxic reaches the minimum precision.
_MIN_G, _MIN_PRECISION = 3.84, 1 / 3
_N_STEPS = 400
_STEP_SIZE = 0.1
_WEIGHT_DECAY = 0.01
# Round aggregates to hide floating-point differences caused by the merge order of partial sums.
_DECIMALS = 6
# Fixed-point resolution for cumulative sums, so rounding error does not carry over between texts.
_WEIGHT_STEP = 2.0**-40


@dataclass(frozen=True)
class TermDensityMatrix:
    """Sparse document-term matrix in coordinate (COO) format, sorted by row."""

    n_rows: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector of term weights."""
        return np.bincount(self.rows, self.values * weights[self.terms], self.n_rows)

    def sum_rows(self, weights: np.ndarray, n_terms: int) -> np.ndarray:
        """Return the weighted sum of the rows, given one weight per row."""
        return np.bincount(self.terms, self.values * weights[self.rows], n_terms)


@dataclass(frozen=True)
class Occurrences:
    """Term occurrences in a batch of texts, each with its batch-wide word index."""

    n_words: np.ndarray
    words: np.ndarray
    terms: np.ndarray

    @classmethod
    def in_texts(cls, texts: pa.Array) -> "Occurrences":
        """Extract all terms from the texts as 64-bit hashes."""
        symbols, offsets = encode_letters(texts, padding=1)
        starts, ends = (np.flatnonzero(np.diff(symbols != SPACE)) + 1).reshape(-1, 2).T
        # A term hash is a sum of (position, symbol) hashes, so stems need no extra pass.
        positions = concat_ranges(0, np.diff(starts, prepend=0, append=len(symbols)))
        mixed = ((positions << 16) + symbols).view(np.uint64) * _HASH_MULTIPLIER
        prefix_sums = np.cumsum((mixed ^ (mixed >> 29)) * _HASH_MULTIPLIER).view(
            np.int64
        )
        # Include the trailing space in a whole word's hash to distinguish it from a stem.
        words = [np.arange(len(starts))]
        term_ends = [ends]
        for length in _STEM_LENGTHS:
            words.append(np.flatnonzero(ends - starts >= length))
            term_ends.append(starts[words[-1]] + length - 1)
        words = np.concatenate(words)
        term_ends = np.concatenate(term_ends)
        n_words = np.diff(np.searchsorted(starts, offsets))
        return cls(
            n_words, words, prefix_sums[term_ends] - prefix_sums[starts - 1][words]
        )

    def among(self, terms: pd.Index) -> "Occurrences":
        """Filter to the given terms, replacing each hash with its index in ``terms``."""
        term_ids = terms.get_indexer(self.terms)
        return Occurrences(
            self.n_words, self.words[term_ids >= 0], term_ids[term_ids >= 0]
        )

    def densities(self, n_words: np.ndarray) -> TermDensityMatrix:
        """Compute densities of indexed terms over consecutive spans with the given word counts."""
        word_to_span = np.repeat(np.arange(len(n_words)), n_words)
        cells, counts = np.unique(
            word_to_span[self.words] << 32 | self.terms, return_counts=True
        )
        spans, terms = np.divmod(cells, 1 << 32)
        values = np.minimum(counts * _PASSAGE_WORDS / n_words[spans], 1)
        return TermDensityMatrix(len(n_words), spans, terms, values)

    def heaviest_passages(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's maximum total weight of distinct indexed terms in a sliding window.

        Weights must be non-negative.
        """
        order = np.lexsort((self.words, self.terms))
        offsets = lengths_to_offsets(self.n_words)
        words = self.words[order]
        terms = self.terms[order]
        text_ids = np.searchsorted(offsets, words, side="right") - 1
        # An occurrence counts until it leaves the window, its text ends, or the term repeats.
        ends = np.minimum(words + _PASSAGE_WORDS, offsets[text_ids + 1])
        repeated = np.flatnonzero(terms[:-1] == terms[1:])
        ends[repeated] = np.minimum(ends[repeated], words[repeated + 1])

        quantized = np.rint(weights[terms] / _WEIGHT_STEP).astype(np.int64)
        deltas, max_weights = (
            np.zeros(n, np.int64) for n in (offsets[-1] + 1, len(self.n_words))
        )
        np.add.at(deltas, words, quantized)
        np.subtract.at(deltas, ends, quantized)
        np.maximum.at(max_weights, text_ids, np.cumsum(deltas)[words])
        return max_weights * _WEIGHT_STEP


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model: term hashes, their weights, and the bias (the logit when no term matches)."""

    terms: pd.Index
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Score a batch of texts, returning the column that ``score_toxicity`` adds."""
        occurrences = Occurrences.in_texts(texts).among(self.terms)
        evidence = np.maximum(
            occurrences.densities(occurrences.n_words).times(self.weights),
            occurrences.heaviest_passages(self.weights) / _SINGLE_PASSAGE_PENALTY,
        )
        return [_sigmoid(self.bias + evidence)]


def fit_toxicity_model(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_toxic: int = 10_000,
    block_size: int = 30_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit a model on a bounded sample of labelled positives, using all documents as unlabelled.

    With no positives or no discriminative terms, every text scores below 0.5. Duplicate toxic ids
    count once, and null or unmatched ids label no document. Rows are deduplicated by id and text
    before they are assigned to blocks, so duplicates cannot make a block too large.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        toxic_ids: The ``doc_id`` of each document confirmed to be toxic.
        prior: Fraction of all documents that are toxic, whether labelled or not.
        max_toxic: Maximum number of positives to train on, sampled by hash.
        block_size: Approximate maximum number of unlabelled documents a task holds at a time.
        max_terms: Maximum vocabulary size. The most discriminative terms are kept.
    """
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    docs = docs.select("doc_id", sanitize_text("text").alias("text"))
    ids = (
        toxic_ids.select("doc_id")
        .distinct()
        .orderBy(F.hash("doc_id"), "doc_id")
        .limit(max_toxic)
    )
    toxic_docs, n_toxic = materialize_with_count(
        docs.join(broadcast(ids), "doc_id", "left_semi")
    )
    n_docs = max(docs.count(), 1)
    n_blocks = math.ceil(n_docs / block_size)

    observed = sum_term_densities(toxic_docs).withColumnRenamed("total", "seen")
    # Smooth with one pseudocount per block to exclude terms found in a few positives by chance.
    expected = (col("total") + n_blocks) * n_toxic / n_docs
    totals = observed.join(sum_term_densities(docs), "term").withColumn(
        "expected", expected
    )
    terms = _select_discriminative_terms(totals, prior, max_terms)
    if terms.empty:
        return ToxicityModel(terms, np.zeros(0), min(np.log(prior / (1 - prior)), -1))

    toxic = _lists_to_matrix(
        _vectorize_documents(toxic_docs, terms)
        .orderBy("draw")
        .limit(max_toxic)
        .toArrow()
    )
    parameters = _fit_blocks(
        toxic, _vectorize_documents(docs, terms), n_blocks, prior, len(terms)
    )
    return ToxicityModel(terms, parameters[:-1], parameters[-1])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: Column | str = "text"
) -> DataFrame:
    """Add a ``score`` column from 0 to 1, computed over the full text without a shuffle.

    A highly toxic passage raises the score regardless of how much clean text surrounds it. Null or
    empty texts get the model's minimum score. Identical texts get identical scores, and an empty
    input produces an empty result.
    """
    return add_text_columns(docs, text, model.score, "score double")


def minimise_risk(
    toxic: TermDensityMatrix, unlabelled: TermDensityMatrix, prior: float, n_terms: int
) -> tuple[np.ndarray, float]:
    """Minimise the sigmoid-loss PU risk with Adam. Return the non-negative weights and the bias."""

    def loss_and_grad(
        texts: TermDensityMatrix, parameters: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the mean loss of labelling these texts as clean, and its gradient."""
        scores = _sigmoid(parameters[-1] + texts.times(parameters))
        logit_grads = scores * (1 - scores) / texts.n_rows
        return scores.mean(), np.append(
            texts.sum_rows(logit_grads, n_terms), logit_grads.sum()
        )

    parameters, first_moment, second_moment = np.zeros((3, n_terms + 1))
    for step in range(1, _N_STEPS + 1):
        toxic_loss, toxic_gradient = loss_and_grad(toxic, parameters)
        unlabelled_loss, unlabelled_gradient = loss_and_grad(unlabelled, parameters)
        clean_risk = unlabelled_loss - prior * toxic_loss
        clean_gradient = unlabelled_gradient - prior * toxic_gradient
        gradient = (
            clean_gradient - prior * toxic_gradient
            if clean_risk >= 0
            else -clean_gradient
        )
        gradient[:-1] += _WEIGHT_DECAY * prior / toxic.n_rows * parameters[:-1]

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        parameters = parameters - _STEP_SIZE * first_moment / (1 - 0.9**step) / scale
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], parameters[-1]


def sum_term_densities(docs: DataFrame, terms: pd.Index | None = None) -> DataFrame:
    """Return the ``total`` density of each ``term`` across all texts, optionally only ``terms``."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk for batch in batches for chunk in chunk_texts(batch["text"])
        ):
            occurrences = Occurrences.in_texts(texts)
            vocab = pd.Index(occurrences.terms).unique() if terms is None else terms
            densities = occurrences.among(vocab).densities(occurrences.n_words)
            totals = densities.sum_rows(np.ones(len(texts)), len(vocab)).astype(float)
            yield pa.record_batch({"term": vocab.to_numpy(), "total": totals}).filter(
                totals > 0
            )

    partial_sums = docs.select("text").mapInArrow(
        compute_partial_sums, "term long, total double"
    )
    return partial_sums.groupBy("term").agg(
        F.round(F.sum("total"), _DECIMALS).alias("total")
    )


def _select_discriminative_terms(
    totals: DataFrame, prior: float, max_terms: int
) -> pd.Index:
    """Select terms overrepresented in the labelled positives, by descending G statistic."""
    observed = col("seen")
    expected = col("expected")
    ranked_terms = (
        totals.filter(prior * observed >= max(_MIN_PRECISION, prior) * expected)
        .withColumn(
            "g_statistic",
            2 * (observed * log(observed / expected) - (observed - expected)),
        )
        .filter(col("g_statistic") >= _MIN_G)
        .orderBy(desc("g_statistic"), "term")
    )
    return pd.Index(ranked_terms.limit(max_terms).toArrow()["term"].to_numpy())


def _fit_blocks(
    toxic: TermDensityMatrix,
    unlabelled: DataFrame,
    n_blocks: int,
    prior: float,
    n_terms: int,
) -> np.ndarray:
    """Fit one model per block and return the averaged parameters: the weights, then the bias."""

    def fit_block(block: pa.Table) -> pa.Table:
        weights, bias = minimise_risk(
            toxic, _lists_to_matrix(block.sort_by("draw")), prior, n_terms
        )
        return pa.table(
            {"position": np.arange(n_terms + 1), "value": np.append(weights, bias)}
        )

    # Blocks are small but CPU-intensive, so AQE must not coalesce them into a single task.
    mean_parameters = (
        unlabelled.distinct()
        .withColumn("block", pmod("draw", lit(n_blocks)).cast("int"))
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(fit_block, "position long, value double")
        .groupBy("position")
        .agg(F.round(avg("value"), _DECIMALS).alias("value"))
    )
    return mean_parameters.toArrow().sort_by("position")["value"].to_numpy()


def _vectorize_documents(docs: DataFrame, terms: pd.Index) -> DataFrame:
    """Map each document to a hash (``draw``) and a sparse density vector (``terms``, ``values``)."""
    hashed = docs.select(xxhash64("doc_id", "text").alias("draw"), "text")
    kernel = partial(_density_lists, terms=terms)
    schema = "terms array<int>, values array<double>"
    return add_text_columns(hashed, "text", kernel, schema).drop("text")


def _density_lists(texts: pa.Array, terms: pd.Index) -> list[pa.Array]:
    occurrences = Occurrences.in_texts(texts).among(terms)
    densities = occurrences.densities(occurrences.n_words)
    offsets = lengths_to_offsets(np.bincount(densities.rows, minlength=len(texts)))
    return [
        pa.ListArray.from_arrays(offsets, flat)
        for flat in (densities.terms, densities.values)
    ]


def _lists_to_matrix(texts: pa.Table) -> TermDensityMatrix:
    terms = texts["terms"].combine_chunks()
    values = texts["values"].combine_chunks()
    rows = np.repeat(np.arange(len(terms)), terms.value_lengths())
    return TermDensityMatrix(
        len(terms), rows, terms.flatten().to_numpy(), values.flatten().to_numpy()
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
