"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing tion".split(),
    "de": "sch ein ung ver keit lich ge zu ach ü ß pf".split(),
    "fi": "ka ssa llä nen yy uo kki aa tä mi pu vä".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ть".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "1234 !!",
    "A b c\x1cd\x85e\x00f",
    "İSTANBUL Straße ΟΔΟΣ é 漢字かな 😀 𝒜",
    "it's <|endoftext|> WE'LL <|startoftext|><|endoftext|",
]


def generate_text(pick: random.Random, n_words: int, language: str = "en") -> str:
    """Generate random pseudo-words from a language's syllables."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(n_words)
    )


def make_documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 2
) -> DataFrame:
    """Build a DataFrame from tuples of the leading ``SCHEMA`` columns; the others are null."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(n_partitions)


def make_documents_from_texts(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_documents(spark, list(enumerate(texts)))


def collect_ordered_by_id(result: DataFrame, *columns: str) -> list:
    """Collect one column, or tuples of several, ordered by ``doc_id``."""
    sorted_rows = sorted(
        result.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else row[1:] for row in sorted_rows]
