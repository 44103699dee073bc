"""Integration tests for the jobs and the pipeline on a sample corpus."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, lpad
from tokenizers import Tokenizer

import corpus_pipeline
from milepost.llm import jobs, sql_forms
from milepost.llm.vocabularies import vocabulary_path
from tests.compare import assert_same_rows, by_key
from tests.failures import simulate_executor_loss
from tests.llm.corpus import make_documents
from tests.llm.test_simhash import hamming_distance, reference_fingerprint


@pytest.fixture(scope="module")
def corpus(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def docs(corpus) -> pd.DataFrame:
    return pd.read_parquet(f"{corpus}/documents.parquet")


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def held_out(doc_ids: pd.Series) -> pd.Series:
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_copies, sql_forms.EXACT_COPIES_SQL),
        (jobs.quality_verdicts, sql_forms.QUALITY_COUNTS_SQL),
    ],
    ids=["exact_copies", "quality_verdicts"],
)
def test_job_matches_reference_sql(spark, corpus, docs, job, statement):
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", docs).sql(statement).to_arrow_table()
        )
    result = job(spark, corpus).select(*expected.column_names).toArrow()
    assert_same_rows(result.to_pylist(), expected.to_pylist())


def test_page_texts_extracts_article_content(spark, corpus):
    def extract_article(page: str) -> tuple[str, int]:
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", " ", part)).split())
            for part in parts
        )
        return (text := "\n\n".join(filter(None, blocks))), len(text)

    pages = pd.read_parquet(f"{corpus}/pages.parquet").set_index("page_id")
    result = by_key(jobs.page_texts(spark, corpus), "page_id", "text", "n_chars")
    assert result == pages.html.map(extract_article).to_dict()


def test_models_are_accurate_on_held_out_documents_without_label_leakage(
    spark, corpus, docs, tmp_path
):
    labels = pd.read_parquet(f"{corpus}/labels.parquet")
    mislabeled = docs.assign(lang=docs.lang.mask(held_out(docs.doc_id), "wrong"))
    mislabeled.to_parquet(tmp_path / "documents.parquet")
    mislabeled = labels.assign(
        toxic=labels.toxic.mask(held_out(labels.doc_id), 1 - labels.toxic)
    )
    mislabeled.to_parquet(tmp_path / "labels.parquet")

    result = jobs.language_predictions(spark, str(tmp_path)).toPandas().merge(docs)
    assert result.held_out.equals(held_out(result.doc_id)) and "wrong" not in set(
        result.lang_pred
    )
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.98
    assert result.rejected.mean() < 0.01

    result = (
        jobs.toxicity_scores(spark, str(tmp_path))
        .toPandas()
        .merge(labels)
        .query("held_out")
    )
    assert (result.predicted == result.toxic).mean() > 0.95
    assert result.query("toxic == 1").predicted.mean() > 0.75


def test_pii_spans_are_listed_counted_and_hashed(spark, tmp_path):
    # The addresses and numbers are synthetic.
    texts = [None, "10.0.0.1 b@c.example, a@c.example SSN 078-05-1120"]
    pd.DataFrame({"doc_id": [1, 2], "text": texts}).to_parquet(
        tmp_path / "documents.parquet"
    )
    base_spans = "email:9:20,email:22:33,ip:0:8"
    assert sorted(jobs.personal_data_spans(spark, str(tmp_path)).collect()) == [
        (1, 0, 0, 0, 0, sha256(b""), ""),
        (2, 2, 1, 0, 0, sha256(base_spans.encode()), f"{base_spans},ssn:38:49"),
    ]


def test_word_counts_fingerprints_and_token_digests_match_reference(spark, samples):
    data_dir = str(samples / "sf0.001")
    texts = pd.read_parquet(f"{data_dir}/documents.parquet").set_index("doc_id").text
    word_counts = texts.map(lambda text: len(text.encode().split())).to_dict()
    assert (
        by_key(jobs.word_piece_counts(spark, data_dir), "doc_id", "n_words")
        == word_counts
    )
    assert by_key(jobs.source_mix(spark, data_dir), "doc_id", "size") == word_counts
    fingerprints = texts.map(
        lambda text: f"{reference_fingerprint(text) % 2**64:016x}"
    ).to_dict()
    assert (
        by_key(jobs.near_copies(spark, data_dir), "doc_id", "fingerprint")
        == fingerprints
    )

    reference = Tokenizer.from_file(str(vocabulary_path(jobs.TOKENIZER_FILE)))
    for doc_id, *actual in jobs.token_digests(spark, data_dir).collect():
        ids = reference.encode(texts[doc_id], add_special_tokens=False).ids
        hash_inputs = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, False).encode(),
        )
        assert actual == [len(ids), *map(sha256, hash_inputs)]


@pytest.fixture
def batch_setting(spark):
    """Yield the Arrow batch size config key, unsetting it before and after the test."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(conf_key)
    yield conf_key
    spark.conf.unset(conf_key)


@pytest.mark.parametrize(
    "stage", ["language_id", "exact_dedup", "simhash_near_dedup", "bpe_encoding"]
)
def test_stages_limit_arrow_batch_size_without_splitting_texts(
    spark, batch_setting, stage
):
    dict(corpus_pipeline.STAGES)[stage](
        spark, make_documents(spark, [(1, "a text", "en")]), ""
    )

    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    def measure_batch_sizes(n_texts: int, length: int) -> list[int]:
        texts = spark.range(0, n_texts, 1, 1).select(
            lpad("id", length, "a").alias("text")
        )
        return [
            row[0]
            for row in texts.select(
                arrow_udf(get_batch_bytes, "long")("text")
            ).collect()
        ]

    assert max(measure_batch_sizes(200, 100_000)) < 3_200_000
    assert min(measure_batch_sizes(2, 5_000_000)) >= 5_000_000


def test_pipeline_preserves_configured_arrow_batch_size(spark, batch_setting):
    spark.conf.set(batch_setting, "20m")
    corpus_pipeline.encode_tokens(spark, make_documents(spark, [(1, "a text")]), "")
    assert spark.conf.get(batch_setting) == "20m"


def test_pipeline_applies_every_stage_despite_executor_loss(spark, docs, tmp_path):
    unknown_language_docs = {
        "doc_id": [-1, -2],
        "text": ["Съешь же ещё этих мягких булок " * 9, None],
    }
    pd.concat([docs, pd.DataFrame(unknown_language_docs)]).to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    with simulate_executor_loss(spark):
        encoded = corpus_pipeline.run(
            spark, str(tmp_path), str(tmp_path / "work")
        ).toPandas()
    language_filtered, exact_deduped, near_deduped, mixed = (
        pd.read_parquet(tmp_path / "work" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    )

    assert set(language_filtered.doc_id) <= set(docs.doc_id) and len(
        language_filtered
    ) > 0.99 * len(docs)
    expected_ids = language_filtered.groupby(
        language_filtered.text.map(lambda text: text.encode().lower())
    ).doc_id.max()
    assert sorted(exact_deduped.doc_id) == sorted(expected_ids)
    fingerprints = near_deduped.text.map(reference_fingerprint).tolist()
    assert 0.9 * len(exact_deduped) < len(near_deduped) < len(exact_deduped)
    assert all(
        hamming_distance(a, b) > 4
        for i, a in enumerate(fingerprints)
        for b in fingerprints[:i]
    )
    n_words = [
        stage_df.text.str.split().map(len).sum() for stage_df in (near_deduped, mixed)
    ]
    assert (
        n_words[1] == pytest.approx(n_words[0], rel=0.01)
        and mixed.doc_id.duplicated().any()
    )
    assert Counter(encoded.doc_id) == Counter(mixed.doc_id)
    assert encoded.packed_ids.map(sha256).equals(encoded.ids_sha256)
