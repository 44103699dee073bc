"""Corpus pipeline: filter documents by language, deduplicate, mix sources and tokenize.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last return input rows with their columns unchanged. Documents whose text is null or has
no letters are dropped in the first stage and treated as empty in the others. Nulls in other
columns and duplicate rows are valid input, and an empty input produces an empty output.

The stages share executors, which retain much of the memory allocated by earlier stages. Stages that
pass text to Python therefore cap the Arrow batch size, unless the session already configures one.
"""

from pyspark.sql import DataFrame, SparkSession

from milepost.llm import jobs
from milepost.llm.bpe import encode_and_decode
from milepost.llm.exact_dedup import drop_exact_duplicates
from milepost.llm.language import drop_rejected
from milepost.llm.mixing import resample_sources
from milepost.llm.simhash import drop_near_duplicates
from milepost.session import new_temp_path, limit_python_batches
from milepost.sources import files


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the documents' labels and drop those matching no language."""
    limit_python_batches(spark)
    return drop_rejected(docs, jobs.train_language_identifier(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, keeping the one with the largest ID."""
    limit_python_batches(spark)
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of SimHash near-duplicates."""
    limit_python_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return resample_sources(docs, jobs.SOURCE_WEIGHTS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token IDs, with digests of the IDs and of the decoded text."""
    limit_python_batches(spark)
    encoded_df = encode_and_decode(docs, jobs.load_tokenizer())
    return encoded_df.select(
        "doc_id", *jobs.round_trip_digests(), "lang", "source", "packed_ids"
    )


STAGES = [
    ("language_id", filter_known_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the final output.

    Each stage is checkpointed as Parquet under ``work_dir`` (by default a new directory in
    ``spark.checkpoint.dir``) and read back, so losing an executor reruns at most its own tasks.
    """
    work_dir = work_dir or new_temp_path(spark, "corpus")
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        path = f"{work_dir}/{name}"
        result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(files.escape_glob(path))
    return docs
