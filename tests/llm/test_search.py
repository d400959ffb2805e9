import numpy as np
import pytest

from lanewise.llm.search import top_k_search
from lanewise.sources.tables import create_small_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import rows_of


def _make_embeddings(spark, rows, element_type="bigint"):
    return create_small_dataframe(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def _brute_force(queries, candidates, k):
    for query_id, query in queries:
        neg_scores = [
            (-np.dot(query, vector), i) for i, vector in candidates if i != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize(("element", "unit"), [("bigint", 1), ("double", 0.25)])
def test_tiled_search_with_multilevel_merge_and_ties_matches_brute_force(
    spark, element, unit
):
    rows = list(
        enumerate((np.random.default_rng(0).integers(-2, 3, (300, 4)) * unit).tolist())
    )
    queries = _make_embeddings(spark, rows[::5], element)
    candidates = _make_embeddings(spark, rows, element)
    result_df = top_k_search(queries, candidates, k=7, block_values=100, fan_in=3)
    assert rows_of(result_df) == list(_brute_force(rows[::5], rows, 7))


def test_multi_pass_search_processes_each_query_once(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-2, 3, (50, 4)).tolist()))
    vectors = _make_embeddings(spark, rows)
    result_df = top_k_search(vectors, vectors, k=3, block_values=40, blocks_per_pass=2)
    assert rows_of(result_df) == list(_brute_force(rows, rows, 3))


def test_integer_scores_are_exact_and_saturate_on_overflow(spark):
    large = 2**30
    rows = [
        (1, [large, 1]),
        (2, [large, 0]),
        (3, [large, 1]),
        (4, [2**62, 0]),
        (5, [-(2**62), 0]),
    ]
    result_df = top_k_search(
        _make_embeddings(spark, rows[:1]), _make_embeddings(spark, rows)
    )
    assert rows_of(result_df, "rank", "vec_id", "score") == [
        (1, 4, 2**63 - 1),
        (2, 3, large**2 + 1),
        (3, 2, large**2),
        (4, 5, 1 - 2**63),
    ]


def test_handles_invalid_duplicate_and_short_vectors(spark):
    invalid_rows = [
        (None, [9.0]),
        (7, None),
        (8, [None]),
        (9, [float("nan")]),
        (10, [float("-inf")]),
    ]
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0]), (3, []), *invalid_rows]
    vectors = with_conflicting_columns(_make_embeddings(spark, rows, "float"))
    result_df = top_k_search(
        vectors.filter("vec_id in (1, 7, 8, 9)"), vectors, exclude_self=False
    )
    assert rows_of(result_df) == [(1, 1, 1, 5), (1, 2, 2, 3), (1, 3, 3, 0)]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = _make_embeddings(spark, [(1, [1])])
    empty_df = _make_embeddings(spark, [])
    for inputs in [
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ]:
        assert top_k_search(*inputs).collect() == []
