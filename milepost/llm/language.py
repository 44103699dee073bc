"""Language identification with one character-level language model per language.

Each model is an interpolated Kneser-Ney 4-gram model over lowercase letters and word boundaries.
An n-gram is hashed by packing its 16-bit symbols with the last symbol in the high bits, so hashes
never collide. Hashes are stored in sorted arrays and looked up by binary search.

Spark computes the counts, totals and discounts for every order from the full set of n-grams. The
models sent to the executors are pruned to a bounded size. The probability mass of a pruned n-gram
backs off to the next lower order, so probabilities still sum to one.

Each text is assigned the language with the lowest cross-entropy (bits per symbol), and is rejected
if that is still far above the typical value for the language. The typical values and the rejection
margin are calibrated on 10% of the training texts, using models trained without them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    count_if,
    desc,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from milepost.llm.frames import (
    add_text_columns,
    collect_at_most,
    lengths_to_offsets,
    chunk_texts,
    sanitize_text,
    wrap_rows,
    wrapped_column,
)
from milepost.llm.letters import N_SYMBOLS, SPACE, encode_letters
from milepost.operators.execution import materialize, union_all

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
_ORDER = 4
_SYMBOL_BITS = 16
_TWO_SPACES = SPACE << _SYMBOL_BITS | SPACE
_DEFAULT_DISCOUNT = 0.75
# Below roughly this many symbols, cross-entropy varies more from sampling noise than from topic.
_NOISY_LENGTH = 40
# Number of bins per bit in the cross-entropy calibration histogram.
_STEPS_PER_BIT = 32
# Each language has two models: the final one, and one trained without the calibration set.
_MODEL = ["language", "is_final"]
_STATISTICS = ["ngram", "n", "total", "discount"]


@dataclass(frozen=True)
class SortedHashMap:
    """A map from 64-bit hashes to numbers, stored as parallel arrays sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up each hash in ``keys``, returning ``default`` for missing ones."""
        if not len(self.hashes):
            return np.full(len(keys), default)
        indices = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights, keyed by n-gram order."""

    shares: dict[int, SortedHashMap]
    backoffs: dict[int, SortedHashMap]

    @classmethod
    def from_counts(cls, counts: pd.DataFrame) -> "CharacterModel":
        """Build a model from ``ngram``, ``order``, ``n``, ``total`` and ``discount`` columns."""
        counts = counts.assign(
            ngram=counts.ngram.to_numpy().view(np.uint64)
        ).sort_values("ngram")
        discounted_probs, backoffs = {}, {}
        for order in range(_ORDER, 0, -1):
            order_counts = counts[counts.order == order]
            ngrams, n, total, discount = (
                order_counts[name].to_numpy() for name in _STATISTICS
            )
            discounted_probs[order] = SortedHashMap(ngrams, (n - discount) / total)
            contexts, first, inverse = np.unique(
                _contexts(ngrams, order), return_index=True, return_inverse=True
            )
            backoff_mass = (
                total[first] - np.bincount(inverse, n) + np.bincount(inverse, discount)
            )
            backoffs[order] = SortedHashMap(contexts, backoff_mass / total[first])
        return cls(discounted_probs, backoffs)


def compute_ngram_probabilities(
    models: Iterable[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per model, the probability of each n-gram's last symbol given its context."""
    levels = []
    for order in range(_ORDER, 0, -1):
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        levels.append((order, unique_ngrams, inverse))
        ngrams = unique_ngrams >> _SYMBOL_BITS
    for model in models:
        probs = 1 / N_SYMBOLS
        for order, unique_ngrams, inverse in reversed(levels):
            backoff = model.backoffs[order].get(_contexts(unique_ngrams, order), 1.0)
            probs = (model.shares[order].get(unique_ngrams, 0.0) + backoff * probs)[
                inverse
            ]
        yield probs


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models with calibrated rejection thresholds.

    Attributes:
        usual_bits: Median cross-entropy of held-out texts for each language.
        margin_bits: Allowed excess over the median for long texts. Short texts get a wider margin.
    """

    languages: list[str]
    models: list[CharacterModel]
    usual_bits: np.ndarray
    margin_bits: float = np.inf

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-language matrix of bits per symbol, and the length of each text."""
        ngrams, offsets = ngram_hashes(texts)
        codes, unique_ngrams = pd.factorize(ngrams)
        is_text = ~_is_padding(unique_ngrams)
        bits = [
            np.add.reduceat((-np.log2(probs) * is_text)[codes], offsets[:-1])
            for probs in compute_ngram_probabilities(self.models, unique_ngrams)
        ]
        lengths = np.maximum(np.diff(offsets) - (_ORDER - 1), 1)
        return np.stack(bits, axis=1) / lengths[:, None], lengths

    def identify(self, texts: pa.Array) -> list:
        """Compute the ``identify_languages`` output columns for a batch of texts."""
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if not self.languages:
            nulls = [None] * len(texts)
            return [
                [UNDETERMINED] * len(texts),
                [0.0] * len(texts),
                ~has_letter,
                nulls,
                nulls,
            ]

        entropies, lengths = self.cross_entropies(texts)
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        thresholds = self.usual_bits[best_idx] + self.margin_bits * _margin_scale(
            lengths
        )
        # The threshold acts as an extra "unknown language" class in the softmax. Adjacent symbols
        # are strongly correlated, so scale the evidence by the square root of the length.
        deltas = np.column_stack([entropies, thresholds]) - min_entropy[:, None]
        scores = np.exp2(
            -np.logaddexp2.reduce(-deltas * np.sqrt(lengths)[:, None], axis=1)
        )
        return [
            np.where(
                has_letter, np.array(self.languages, object)[best_idx], UNDETERMINED
            ),
            scores * has_letter,
            ~has_letter | (min_entropy > thresholds),
            pa.array(min_entropy, mask=~has_letter),
            pa.array(lengths, mask=~has_letter),
        ]


def fit_language_identifier(
    docs: DataFrame,
    text: Column | str = "text",
    language: Column | str = "lang",
    max_ngrams: int = 1_000_000,
    false_rejection_rate: float = 0.01,
    min_margin_bits: float = 1.0,
) -> LanguageIdentifier:
    """Fit n-gram models on the labelled rows and calibrate the rejection thresholds.

    Rows with a null language or no letters are ignored; duplicate rows are counted every time.
    If there are too few rows for calibration, no text containing a letter will be rejected.

    Args:
        max_ngrams: Total n-gram budget, split evenly across at most ``MAX_LANGUAGES`` languages.
            Budget unused by small languages is reallocated to larger ones. The rarest n-grams of
            the largest models are pruned to lower orders only if the total exceeds the budget.
        false_rejection_rate: Maximum fraction of calibration texts that may exceed the margin.
        min_margin_bits: Minimum margin, which avoids rejecting the tail of a very uniform corpus.
    """
    labelled_df = docs.select(language, sanitize_text(text)).toDF("language", "text")
    labelled_df = labelled_df.filter(
        isnotnull("language") & F.col("text").rlike(r"\p{L}")
    )
    # Split on a hash of the text so that duplicates end up in the same split.
    labelled_df = labelled_df.withColumn(
        "calibrates", pmod(xxhash64("text"), lit(10)) == 0
    )

    counts = _select_frequent_ngrams(_count_all_orders(labelled_df), max_ngrams)
    final, unbiased = map(
        _build_identifier, (counts[counts.is_final], counts[~counts.is_final])
    )
    scored_df = identify_languages(labelled_df.filter("calibrates"), unbiased)
    return _calibrate(final, scored_df, false_rejection_rate, min_margin_bits)


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text: Column | str = "text"
) -> DataFrame:
    """Predict each document's language from its full text, without a shuffle.

    Adds ``lang_pred`` (ties go to the language that sorts first), ``score`` (confidence from 0 to
    1, below 0.5 if rejected), ``rejected``, ``cross_entropy`` and ``n_symbols``. Texts with no
    letters are rejected as ``und`` with score 0. If there are no models, all texts are ``und``.
    """
    schema = """lang_pred string, score double, rejected boolean,
        cross_entropy double, n_symbols long"""
    return add_text_columns(docs, text, identifier.identify, schema)


def drop_rejected(
    docs: DataFrame, identifier: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Drop the rows rejected by ``identify_languages``, preserving the input columns."""
    predictions_df = identify_languages(
        wrap_rows(docs), identifier, wrapped_column(text_column)
    )
    return predictions_df.filter("NOT rejected").select("row.*")


def ngram_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram ending at each symbol of the padded texts, and text offsets."""
    symbols, offsets = encode_letters(texts, padding=_ORDER - 1)
    symbols = np.pad(symbols, (_ORDER - 1, 0), constant_values=SPACE)
    sliding_windows = np.ndarray(offsets[-1], "<u8", symbols, strides=symbols.itemsize)
    return sliding_windows.copy(), offsets


def _contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & _context_mask(order)


def _context_mask(order: int) -> int:
    return (1 << _SYMBOL_BITS * (order - 1)) - 1


def _is_padding(ngrams: np.ndarray) -> np.ndarray:
    return ngrams >> _SYMBOL_BITS * (_ORDER - 2) == _TWO_SPACES


def _margin_scale(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(1 + _NOISY_LENGTH / lengths)


def _count_all_orders(labelled_df: DataFrame) -> DataFrame:
    """Count n-grams per model, with ``order``, ``context``, raw ``n_seen`` and Kneser-Ney ``n``."""
    schema = "language string, ngram bigint, n bigint, n_calibrating bigint"
    counts = materialize(
        labelled_df.mapInArrow(_count_ngrams, schema)
        .groupBy("language", "ngram")
        .agg(F.sum("n").alias("n_all"), expr("sum(n - n_calibrating) AS n_other"))
        .selectExpr(
            "language",
            "ngram",
            "stack(2, true, n_all, false, n_other) AS (is_final, n)",
        )
        .filter("n > 0")
    )
    counts = counts.withColumn("n_seen", F.col("n"))
    order_dfs = []
    for order in range(_ORDER, 0, -1):
        context = F.col("ngram").bitwiseAND(_context_mask(order))
        order_dfs.append(counts.withColumns({"order": lit(order), "context": context}))
        # Lower orders use continuation counts: the number of distinct preceding symbols.
        suffix = shiftrightunsigned("ngram", _SYMBOL_BITS).alias("ngram")
        counts = counts.groupBy(*_MODEL, suffix).agg(
            count("*").alias("n"), F.sum("n_seen").alias("n_seen")
        )
    return materialize(union_all(order_dfs))


def _select_frequent_ngrams(counts: DataFrame, max_ngrams: int) -> pd.DataFrame:
    """Collect n-gram statistics, using the lowest frequency cutoff within each model's budget."""
    is_final = F.col("is_final")
    sizes = counts.groupBy("language").agg(count_if(is_final), count_if(~is_final))
    sizes = collect_at_most(sizes.drop("language"), MAX_LANGUAGES, "languages")
    final_cap, unbiased_cap = (
        _max_cap_within_budget(col.to_numpy(), max_ngrams) for col in sizes.columns
    )
    # Each model has at most 256 frequency buckets, which bounds the window and broadcast sizes.
    counts = counts.withColumn("level", floor(4 * log2("n_seen")))
    frequency_window = Window.partitionBy(*_MODEL).orderBy(desc("level"))
    retained_levels_df = (
        counts.groupBy(*_MODEL, "level")
        .agg(F.sum(count("*")).over(frequency_window).alias("n_ngrams"))
        .filter(F.col("n_ngrams") <= when(is_final, final_cap).otherwise(unbiased_cap))
    )
    n_once, n_twice = (count_if(F.col("n") == n) for n in (1, 2))
    discount = when(least(n_once, n_twice) > 0, n_once / (n_once + 2 * n_twice))
    discounts_df = counts.groupBy(*_MODEL, "order").agg(
        discount.otherwise(_DEFAULT_DISCOUNT).alias("discount")
    )
    # Window partitions are bounded because each context has at most one row per symbol.
    total = F.sum("n").over(Window.partitionBy(*_MODEL, "order", "context"))
    frequent_df = (
        counts.withColumn("total", total)
        .join(broadcast(retained_levels_df), [*_MODEL, "level"], "left_semi")
        .join(broadcast(discounts_df), [*_MODEL, "order"])
    )
    return frequent_df.select(*_MODEL, "order", *_STATISTICS).toArrow().to_pandas()


def _max_cap_within_budget(sizes: np.ndarray, budget: int) -> int:
    """Return the largest cap that keeps the sum of the capped sizes within the budget."""
    remaining_budget = budget - lengths_to_offsets(np.sort(sizes))[:-1]
    return int(np.max(remaining_budget // np.arange(len(sizes), 0, -1), initial=0))


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            batch.drop_columns("text").to_pandas().groupby(["language", "calibrates"])
        )
        for (language, is_calibration), row_indices in groups.indices.items():
            ngrams = np.empty(0, np.uint64)
            counts = np.empty(0, np.int64)
            for texts in chunk_texts(batch["text"].take(row_indices)):
                hashes, hash_counts = np.unique(
                    ngram_hashes(texts)[0], return_counts=True
                )
                ngrams, inverse = np.unique(
                    np.concatenate([ngrams, hashes]), return_inverse=True
                )
                counts = np.bincount(
                    inverse, np.concatenate([counts, hash_counts])
                ).astype(int)
            columns = {
                "language": pa.repeat(language, len(ngrams)),
                "ngram": ngrams.view(np.int64),
                "n": counts,
                "n_calibrating": counts * is_calibration,
            }
            yield pa.record_batch(columns).filter(~_is_padding(ngrams))


def _build_identifier(counts: pd.DataFrame) -> LanguageIdentifier:
    models = {
        lang: CharacterModel.from_counts(group)
        for lang, group in counts.groupby("language")
    }
    return LanguageIdentifier(
        list(models), list(models.values()), np.zeros(len(models))
    )


def _calibrate(
    identifier: LanguageIdentifier,
    scored_df: DataFrame,
    rate: float,
    min_margin_bits: float,
) -> LanguageIdentifier:
    """Estimate median cross-entropies and the margin from a bounded histogram of scored texts."""
    bins = scored_df.filter("cross_entropy IS NOT NULL").groupBy(
        "lang_pred",
        (ceil(F.col("cross_entropy") * _STEPS_PER_BIT) / _STEPS_PER_BIT).alias("bits"),
        F.pow(2, F.round(log2("n_symbols"))).alias("length"),
    )
    bins = bins.agg(count("*").alias("n")).toArrow().to_pandas()
    if bins.empty:
        return identifier

    def weighted_quantile(values: pd.Series, q: float) -> float:
        weights = bins.n[values.index].to_numpy()
        return float(
            np.quantile(values.to_numpy(), q, weights=weights, method="inverted_cdf")
        )

    median_bits = bins.groupby("lang_pred").bits.agg(weighted_quantile, 0.5)
    excess = (bins.bits - bins.lang_pred.map(median_bits)) / _margin_scale(bins.length)
    return replace(
        identifier,
        usual_bits=median_bits.reindex(
            identifier.languages, fill_value=np.inf
        ).to_numpy(),
        margin_bits=max(min_margin_bits, weighted_quantile(excess, 1 - rate)),
    )
