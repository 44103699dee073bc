"""Jobs that run the operators on full corpus tables with production parameters.

A corpus directory contains ``documents.parquet`` (doc_id, text, lang, source), ``pages.parquet``
(page_id, url, html) and ``labels.parquet`` (doc_id, toxic). Each job returns a narrow report with
one row per input row. Jobs that train a model hold out 20% of the documents for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    avg,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from milepost.llm.bpe import BytePairTokenizer, encode_and_decode
from milepost.llm.exact_dedup import find_exact_duplicates
from milepost.llm.language import (
    LanguageIdentifier,
    fit_language_identifier,
    identify_languages,
)
from milepost.llm.main_text import extract_main_text
from milepost.llm.mixing import plan_mix
from milepost.llm.personal_data import detect_pii
from milepost.llm.quality import apply_quality_rules
from milepost.llm.simhash import find_near_duplicates
from milepost.llm.token_counts import WordPieceCounter, count_tokens
from milepost.llm.toxicity import fit_toxicity_model, score_toxicity
from milepost.llm.vocabularies import read_wordpieces, vocabulary_path
from milepost.sources import files

__all__ = [
    "exact_copies",
    "language_predictions",
    "near_copies",
    "page_texts",
    "personal_data_spans",
    "quality_verdicts",
    "source_mix",
    "token_digests",
    "toxicity_scores",
    "word_piece_counts",
]

SOURCE_WEIGHTS = (1, 2, 3)
WORDPIECE_FILE = "byte_bpe_50k.json"
TOKENIZER_FILE = "word_bpe_49k.json"
_BASE_PII_TYPES = ("email", "ip", "card", "phone")
_BASE_RULES = ["n_words", "repeat_word_ratio"]
# A table up to this size on disk is likely a single row group, so only one core would scan it.
_SMALL_TABLE_BYTES = 32 << 20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(files.escape_glob(f"{data_dir}/{table}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores only if it is one small file."""
    docs = read_table(spark, data_dir, "documents")
    if files.is_folder(spark, path := f"{data_dir}/documents.parquet"):
        return docs
    is_small = files.size(spark, path) <= _SMALL_TABLE_BYTES
    return docs.repartition(spark.sparkContext.defaultParallelism) if is_small else docs


def is_held_out() -> Column:
    """Return whether a row is in the 20% holdout set. Rows with a null ID are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Train a language identifier on the documents outside the holdout set."""
    return fit_language_identifier(docs.filter(~is_held_out()))


def load_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the BPE tokenizer used to encode the corpus."""
    return BytePairTokenizer(vocabulary_path(TOKENIZER_FILE, tokenizer_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    counter = WordPieceCounter(
        read_wordpieces(vocabulary_path(WORDPIECE_FILE, tokenizer_dir))
    )
    counts_df = count_tokens(read_documents(spark, data_dir), counter)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag poorly fitting predictions as rejected."""
    docs = read_documents(spark, data_dir)
    return identify_languages(docs, train_language_identifier(docs)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
        "cross_entropy",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts and digest, plus all spans as kind:start:end."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.is_base)
    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in _BASE_PII_TYPES),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample from each document, cycling source weights 1, 2 and 3."""
    plan_df = plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document retained by exact text deduplication."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest ID in its near-duplicate cluster."""
    clusters_df = find_near_duplicates(read_documents(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is toxic.

    Uses positive-unlabelled learning: the training labels provide the known positives, and their
    positive rate is the class prior. No document is used as a labelled negative.
    """
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    prior = labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    model = fit_toxicity_model(
        docs.filter(~is_held_out()), labels.filter("toxic = 1"), prior
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and failed rules.

    ``base_failed`` flags documents that are too short or repetitive.
    """
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        arrays_overlap("failed_rules", lit(_BASE_RULES)).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    encoded_df = encode_and_decode(
        read_documents(spark, data_dir), load_tokenizer(tokenizer_dir)
    )
    return encoded_df.select("doc_id", *round_trip_digests())


def round_trip_digests() -> list[Column]:
    """Return token count and digest columns for comparing ``encode_and_decode`` results cheaply."""
    return [
        expr("length(packed_ids) DIV 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
