"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
PAGES_SCHEMA = "page_id bigint, url string, html string"

# Covers null and empty text, no words, unusual whitespace, casing, diacritics and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n\n",
    "12 34 ?!",
    "one",
    "ONE",
    " two  words ",
    "Élan élan ÉLAN İ ß",
    "no\xa0break\u2003spaces\u0085here\x1c\x1f",
    "漢字 かな 😀 e\u0301 \x00 \ufffd",
    "x" * 70_000,
]

# Names that could collide with columns the operators create.
CONFLICTING_COLUMNS = """row id text_ key rank range count n score size slot shard block position weight stream
    spans lines version found arc cell end high signed a.b""".split()


def random_words(
    rng: random.Random, count: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    langs: Sequence[str | None] = ("en",),
    sources: Sequence[str | None] = ("web",),
) -> DataFrame:
    """Create documents with sequential IDs from 0, assigning languages and sources round-robin."""
    rows = [
        (i, text, langs[i % len(langs)], sources[i % len(sources)], len(text or ""))
        for i, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_preserves_conflicting_columns(
    result: DataFrame, added_columns: Sequence[str]
) -> None:
    """Assert that columns from ``with_conflicting_columns`` are unchanged, except ``added_columns``."""
    assert len(set(result.columns)) == len(result.columns)
    row = result.first().asDict()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
        added_columns
    ) & set(CONFLICTING_COLUMNS)
