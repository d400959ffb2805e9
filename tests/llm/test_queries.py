import re

import pytest

from lanewise.llm import queries
from tests.support import assert_matches_sql

WITH_SQL = {
    queries.nearest_embeddings: queries.NEAREST_EMBEDDINGS_SQL,
    queries.deduplicated_lines: queries.DEDUPLICATED_LINES_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.near_duplicate_classes: queries.NEAR_DUPLICATE_CLASSES_SQL,
}
WITHOUT_SQL = [
    queries.source_mixture,
    queries.document_languages,
    queries.token_digests,
    queries.document_shards,
    queries.language_model_scores,
]


@pytest.mark.parametrize("query", WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus", "empty_corpus"])
def test_query_matches_reference_sql(spark, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), WITH_SQL[query], data_dir)


@pytest.mark.parametrize("query", WITHOUT_SQL)
def test_query_returns_one_row_per_document(spark, odd_corpus, empty_corpus, query):
    result = query(spark, odd_corpus).toArrow()
    empty_result = query(spark, empty_corpus).toArrow()
    assert sorted(result["doc_id"].to_pylist()) == list(range(64))
    assert (empty_result.num_rows, empty_result.schema.types) == (
        0,
        result.schema.types,
    )


@pytest.mark.parametrize(
    "query",
    [queries.source_mixture, queries.deduplicated_lines, queries.document_shards],
)
def test_query_plan_has_no_python_udfs_or_non_equi_joins(
    spark, sample_dir, capsys, query
):
    query(spark, sample_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
