import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm import jaccard
from lanewise.llm.prefix_tree import find_similar_sets
from lanewise.sources.tables import create_small_dataframe
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    make_documents,
    with_conflicting_columns,
    random_words,
)
from tests.support import rows_of

# Each set is represented as (shared tokens, number of tokens exclusive to that set).
_TOKEN_SETS_STRATEGY = st.lists(
    st.tuples(st.sets(st.integers(-4, 6), min_size=1), st.integers(0, 2)), max_size=12
)


def _as_arrays(token_sets):
    sizes = np.array([len(tokens) + n_exclusive for tokens, n_exclusive in token_sets])
    return [np.array(sorted(tokens)) for tokens, _ in token_sets], sizes


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    _TOKEN_SETS_STRATEGY,
    _TOKEN_SETS_STRATEGY,
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_tree_finds_each_similar_pair_once(indexed_sets, probe_sets, threshold):
    actual = find_similar_sets(
        *_as_arrays(indexed_sets), *_as_arrays(probe_sets), threshold
    )
    assert sorted((i, j) for i, matches in actual for j in matches) == [
        (i, j)
        for i, (x, x_exclusive) in enumerate(indexed_sets)
        for j, (y, y_exclusive) in enumerate(probe_sets)
        if len(x & y) >= threshold * (len(x | y) + x_exclusive + y_exclusive)
    ]


def _brute_force(texts: list[str], threshold: Fraction, n: int) -> list[tuple]:
    tokenized = [text.split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, 1)) if w}
        for w in tokenized
    ]
    roots, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, x), (j, y) in combinations(enumerate(shingle_sets), 2):
        if x and len(x & y) >= threshold * len(x | y):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            min_root, max_root = sorted([roots[i], roots[j]])
            roots = [min_root if root == max_root else root for root in roots]
    return list(zip(range(len(shingle_sets)), map(len, shingle_sets), roots, degrees))


def _make_near_duplicates(rng: random.Random, vocab_size: int) -> list[str]:
    """Generate chains of lightly edited duplicates, plus pages that are mostly a shared template."""
    texts = [
        random_words(rng, rng.choice([2, 6, 9, 30, 150]), vocab_size) for _ in range(25)
    ]
    for _ in range(250):
        variant = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(variant))
            variant[pos : pos + rng.randrange(3)] = random_words(
                rng, rng.randrange(3), vocab_size
            )
        texts.append(variant)
    template = random_words(rng, 84, vocab_size)
    texts += [
        template + random_words(rng, rng.randrange(25), vocab_size) for _ in range(60)
    ]
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(
    ("threshold", "n", "vocabulary"),
    [(Fraction(4, 5), 5, 10_000), (Fraction(1, 2), 1, 300)],
)
def test_tiled_groups_and_chains_match_brute_force(spark, threshold, n, vocabulary):
    texts = _make_near_duplicates(random.Random(n), vocabulary)
    docs = make_documents(spark, texts).repartition(3)
    components = jaccard.find_jaccard_components(
        docs, float(threshold), n, block_tokens=2000
    )
    assert rows_of(components) == _brute_force(texts, threshold, n)


def test_pairs_at_threshold_match_regardless_of_which_shingles_differ(spark):
    """Many small sets have the differing shingle first in hash order, every filter's worst case."""
    rng, texts = random.Random(0), []
    for size in [5, 10, 15, 20, 50] * 30:
        words = random_words(rng, size + 5)
        texts += [
            " ".join(prefix)
            for prefix in (words[:-1], words[: size * 4 // 5 + 4], words)
        ]
    components = jaccard.find_jaccard_components(make_documents(spark, texts))
    assert rows_of(components) == _brute_force(texts, Fraction(4, 5), 5)


def test_keeps_one_document_per_component_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr("lanewise.operators.joins.BROADCAST_BYTES", 0)
    long_text = " ".join(random_words(random.Random(0), 100_000))
    expected = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (3, None),
        (4, None),
        (5, long_text),
    ]
    rows = [*expected, (2, "A\tB"), (6, f"new {long_text}"), (6, f"new {long_text}")]
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert rows_of(deduplicated, "doc_id", "text") == expected
    assert_preserves_conflicting_columns(deduplicated, [])
