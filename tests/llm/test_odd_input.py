"""Test every operator on nulls, duplicates, long texts, column name conflicts and empty input."""

import random

import pytest
from pyspark.sql.functions import col, create_map, lit

import corpus_pipeline
from milepost.llm import bpe, jobs, language, toxicity
from milepost.llm.exact_dedup import find_exact_duplicates
from milepost.llm.mixing import plan_mix
from milepost.llm.personal_data import detect_pii
from milepost.llm.quality import apply_quality_rules
from milepost.llm.simhash import find_near_duplicates
from milepost.llm.token_counts import WordPieceCounter, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

CONFLICTING_COLUMNS = "row id digest code size draw rate SCORE kept n_words spans decoded rejected language"
ANNOTATORS = {
    "token_counts": lambda docs: count_tokens(docs, WordPieceCounter([b" a"])),
    "language": lambda docs: language.identify_languages(
        docs, jobs.train_language_identifier(docs)
    ),
    "personal_data": detect_pii,
    "mixing": lambda docs: plan_mix(docs, jobs.SOURCE_WEIGHTS),
    "exact_copies": find_exact_duplicates,
    "near_copies": find_near_duplicates,
    "toxicity": lambda docs: toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, docs, prior=0.1)
    ),
    "quality": apply_quality_rules,
    "bpe": lambda docs: bpe.encode_and_decode(docs, jobs.load_tokenizer()),
}


@pytest.fixture(scope="module")
def odd_docs(spark, tmp_path_factory):
    input_rows = [
        (n, text, "en" if n % 2 else None, "a")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    input_rows += [
        (None, None),
        (None, "no id", "en"),
        (30, generate_text(random.Random(1), 250_000), "en"),
    ]
    input_rows += [(20, "twice the same row", "en", "b")] * 2
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMNS.split()}
    extra_columns["a.`b"] = create_map(lit(1), col("doc_id"))
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    make_documents(spark, input_rows).withColumns(extra_columns).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("name", ANNOTATORS)
def test_operator_annotates_every_row_with_unique_column_names(odd_docs, name):
    result = ANNOTATORS[name](odd_docs)
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    actual_ids = [row.doc_id for row in result.collect()]
    assert sorted(actual_ids, key=str) == sorted(
        (row.doc_id for row in odd_docs.collect()), key=str
    )
    assert ANNOTATORS[name](odd_docs.filter("doc_id < 0")).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_schema_and_row_values(spark, odd_docs, name, stage):
    result = stage(spark, odd_docs, "unused")
    if name == "bpe_encoding":
        assert len(result.collect()) == odd_docs.count()
    else:
        input_rows = odd_docs.collect()
        output_rows = result.collect()
        assert result.dtypes == odd_docs.dtypes
        assert output_rows and all(row in input_rows for row in output_rows)
    assert stage(spark, odd_docs.limit(0), "unused").collect() == []
