"""Deduplicate multi-line passages across a corpus.

Each document is split into sliding windows of three lines by default. Only the window hashes are
shuffled to find each window's first occurrence. Later occurrences are merged into spans per
document and removed. Single repeated lines, such as a greeting or a closing brace, are kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.columns import pack_row, named, unpack_row
from lanewise.operators.joins import join_groups
from lanewise.sources.workspace import checkpoint

_WHITESPACE_CHARS = " \t\r\x0b\x0c"
_DOCUMENT_KEY = ["id", "version"]
_WINDOW_HASH_COLUMNS = ["high", "low"]
_SPANS_TYPE = "array<struct<first_line: int, last_line: int>>"


def _hash_line_windows(texts_df: DataFrame, window_lines: int) -> DataFrame:
    """Return each window's document key, 128-bit hash, and first and last line numbers."""
    numbered_lines = F.transform(
        F.split("text", "\n"),
        lambda line, line_number: F.struct(
            line_number.alias("number"),
            F.btrim(line, F.lit(_WHITESPACE_CHARS)).alias("content"),
        ),
    )
    lines = F.col("lines")

    def hash_window(start: Column) -> Column:
        contents = [lines[start + offset]["content"] for offset in range(window_lines)]
        return F.struct(
            *(
                F.xxhash64(F.lit(name), *contents).alias(name)
                for name in _WINDOW_HASH_COLUMNS
            ),
            lines[start]["number"].alias("first_line"),
            lines[start + window_lines - 1]["number"].alias("last_line"),
        )

    starts = F.when(
        F.size(lines) >= window_lines,
        F.sequence(F.lit(0), F.size(lines) - window_lines),
    )
    non_blank_lines = F.filter(numbered_lines, lambda line: line["content"] != "")
    return texts_df.select(*_DOCUMENT_KEY, non_blank_lines.alias("lines")).select(
        *_DOCUMENT_KEY, F.inline(F.transform(starts, hash_window))
    )


def _find_duplicate_windows(windows_df: DataFrame) -> DataFrame:
    position = F.struct(*_DOCUMENT_KEY, "first_line")
    duplicate_hashes_df = (
        windows_df.groupBy(*_WINDOW_HASH_COLUMNS)
        .agg(F.min(position).alias("earliest"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return join_groups(windows_df, duplicate_hashes_df, _WINDOW_HASH_COLUMNS).filter(
        position != F.col("earliest")
    )


def _merge_spans(duplicates_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent duplicate windows into spans."""
    grouped_df = duplicates_df.groupBy(*_DOCUMENT_KEY).agg(
        F.expr("sort_array(collect_set(struct(first_line, last_line))) as cuts")
    )
    starts_sql = "filter(cuts, (cut, i) -> nvl(cut.first_line > get(cuts, i - 1).last_line + 1, true))"
    ends_sql = "filter(cuts, (cut, i) -> nvl(get(cuts, i + 1).first_line > cut.last_line + 1, true))"
    spans_sql = f"zip_with({starts_sql}, {ends_sql}, (a, b) -> struct(a.first_line, b.last_line))"
    return grouped_df.select(
        *_DOCUMENT_KEY, F.expr(spans_sql).cast(_SPANS_TYPE).alias("spans")
    )


_RETAINED_LINES_SQL = """
    flatten(transform(array(split(text, '\\n')), lines -> flatten(zip_with(
        array_prepend(spans.last_line, -1),
        array_append(spans.first_line, size(lines)),
        (after, before) -> slice(lines, after + 2, before - after - 1)
    ))))
"""


def remove_repeated_lines(
    docs: DataFrame,
    window_lines: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove each window of ``window_lines`` lines that occurred earlier, keeping every row.

    Occurrences are ordered by document id (nulls first), then by position in the document. Lines
    are split on line feeds and trimmed before comparison. Windows skip blank lines, which are
    removed only if they fall inside a removed window. ``removed_spans`` lists the zero-based first
    and last line of each removed span, and ``n_removed_lines`` counts the lines in those spans.
    Existing columns with the same names are overwritten.

    Null texts and texts shorter than one window are unchanged, and a fully duplicated text becomes
    empty. Rows with the same id and text count as one document and get the same result; different
    texts with the same id are ordered by hash. Empty input produces empty output.
    """
    if window_lines < 1:
        raise ValueError("A window must hold at least one line.")
    text = named(text_col)
    texts_df = pack_row(docs, id=named(id_col), version=F.xxhash64(text), text=text)
    spans_df = _merge_spans(
        _find_duplicate_windows(checkpoint(_hash_line_windows(texts_df, window_lines)))
    )

    other_cols = [
        F.col("row")[name].alias(name) for name in docs.columns if name != text_col
    ]
    joined_df = join_groups(
        texts_df.withColumn("row", F.struct(*other_cols)),
        spans_df,
        _DOCUMENT_KEY,
        "left",
    )
    n_removed_sql = (
        "aggregate(spans, 0L, (n, span) -> n + span.last_line - span.first_line + 1)"
    )
    cleaned_df = joined_df.select(
        "row",
        F.expr(
            f"if(spans is null, text, array_join({_RETAINED_LINES_SQL}, '\\n'))"
        ).alias(text_col),
        F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("removed_spans"),
        F.expr(f"nvl({n_removed_sql}, 0) as n_removed_lines"),
    )
    return unpack_row(cleaned_df, text_col, "removed_spans", "n_removed_lines")
