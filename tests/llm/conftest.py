import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lanewise.sources.tables import create_small_dataframe, table_path
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    make_documents,
    random_words,
)


def _write(spark, data_dir: Path, texts: list, vectors: list, pages: list) -> str:
    tables = {
        "documents": make_documents(
            spark, texts, ["en", "de", None], ["a", "b", "a", None]
        ),
        "embeddings": create_small_dataframe(
            spark, [(25 * i, v) for i, v in enumerate(vectors)], EMBEDDINGS_SCHEMA
        ),
        "pages": create_small_dataframe(
            spark, [(i - 2, *page) for i, page in enumerate(pages)], PAGES_SCHEMA
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), table_path(str(data_dir), name))
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Create a synthetic data directory with nulls, duplicates, ties and very short and long values."""
    rng = random.Random(0)
    lines = [" ".join(random_words(rng, 6)) for _ in range(4)] + ["", " \r"]
    texts = EDGE_CASE_TEXTS * 2 + [
        "\n".join(rng.choices(lines, k=12)) for _ in range(40)
    ]
    vectors = [None, [1.0, None], [float("nan"), 0.0], [float("inf"), 0.0], [0.0, 0.0]]
    vectors += [
        [rng.choice([-0.5, 0.001, 0.5]), rng.choice([-0.001, 1.0])] for _ in range(30)
    ]
    bodies = [None, "", "x" * 999, "x" * 1000, "é" * 500, "\r\n\r\nWARC/1.1\r\n" * 99]
    pages = [
        (url, html)
        for url in (None, "", "http://example.com/a\r\nb")
        for html in bodies
    ]
    return _write(spark, tmp_path_factory.mktemp("odd-corpus"), texts, vectors, pages)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return _write(spark, tmp_path_factory.mktemp("empty-corpus"), [], [], [])
