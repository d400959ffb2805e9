import random

import pytest

from lanewise.llm.line_dedup import remove_repeated_lines
from lanewise.sources.tables import create_small_dataframe
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    make_documents,
    with_conflicting_columns,
)
from tests.support import rows_of


def _brute_force(texts: list[str], window_size: int):
    seen = set()
    for lines in (text.split("\n") for text in texts):
        non_blank, removed = [n for n, line in enumerate(lines) if line.strip()], set()
        for indices in zip(*(non_blank[offset:] for offset in range(window_size))):
            window = tuple(lines[n].strip() for n in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        yield "\n".join(line for n, line in enumerate(lines) if n not in removed), len(
            removed
        )


@pytest.mark.parametrize("length", [1, 3, 4])
def test_matches_brute_force_on_random_texts(spark, length):
    rng = random.Random(length)
    lines = ["a", "b", "c", "ab", " a\r", "d", "e", ""]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(30))) for _ in range(60)]
    deduped_df = remove_repeated_lines(
        make_documents(spark, texts).repartition(5), length
    )
    actual = [
        row[1:] for row in rows_of(deduped_df, "doc_id", "text", "n_removed_lines")
    ]
    assert actual == list(_brute_force(texts, length))


def test_merges_overlapping_windows_and_keeps_duplicates_shorter_than_window(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny\na\nb\nz\nb\nc\nd"]
    deduped_df = remove_repeated_lines(
        with_conflicting_columns(make_documents(spark, texts))
    )
    assert rows_of(deduped_df, "text", "removed_spans") == [
        (texts[0], []),
        ("x\ny\na\nb\nz", [(1, 4), (9, 11)]),
    ]
    assert_preserves_conflicting_columns(deduped_df, [])


def test_duplicate_rows_get_same_result_and_null_id_sorts_first(spark):
    rows = [
        (None, "a\nb\nc"),
        (None, "a\nb\nc"),
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, None),
    ]
    deduped_df = remove_repeated_lines(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    )
    assert rows_of(deduped_df, "doc_id", "text") == [
        *rows[:2],
        (1, ""),
        (1, ""),
        (2, None),
    ]


def test_removes_duplicate_lines_within_long_document(spark):
    unique_text = "\n".join(map(str, range(40_000)))
    deduped_df = remove_repeated_lines(
        make_documents(spark, [f"{unique_text}\n{unique_text}"])
    )
    assert rows_of(deduped_df, "text", "removed_spans") == [
        (unique_text, [(40_000, 79_999)])
    ]
