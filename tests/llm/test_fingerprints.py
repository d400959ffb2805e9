import math
import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from lanewise.llm.fingerprints import (
    add_fingerprints,
    build_lexicon,
    likeness,
    resemblance,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    make_documents,
    with_conflicting_columns,
    random_words,
)
from tests.support import rows_of


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(0)
    return [" ".join(["the", "of", *random_words(rng, 120, 5000)]) for _ in range(200)]


@pytest.fixture(scope="module")
def lexicon(spark, texts):
    return build_lexicon(make_documents(spark, texts).repartition(3))


def _compute_similarities(
    spark, lexicon, texts, other_texts, similarity_fn=likeness
) -> list[float]:
    other_docs = make_documents(spark, other_texts).selectExpr(
        "doc_id", "text as other"
    )
    pairs = make_documents(spark, texts).join(other_docs, "doc_id")
    fingerprinted = add_fingerprints(pairs, lexicon, {"a": "text", "b": "other"})
    scores = fingerprinted.select(
        "doc_id", similarity_fn(F.col("a"), F.col("b")).alias("value")
    )
    return [score for _, score in rows_of(scores)]


def test_lexicon_has_exact_idf_for_terms_in_document_frequency_range(texts, lexicon):
    frequencies = Counter(term for text in texts for term in set(text.split()))
    expected = sorted(
        math.log(200 / doc_freq)
        for doc_freq in frequencies.values()
        if 2 <= doc_freq <= 20
    )
    assert [idf for (idf,) in rows_of(lexicon, "idf")] == pytest.approx(expected)


def test_fingerprint_ignores_order_case_stop_words_and_typos(spark, texts, lexicon):
    variants = [", ".join([*text.upper().split()[:1:-1] * 2, "tpyo"]) for text in texts]
    assert set(_compute_similarities(spark, lexicon, texts, variants)) == {1}


def test_subset_signatures_match_after_edits_change_main_signature(
    spark, texts, lexicon
):
    edited = [
        " ".join([*text.split()[:-4], *texts[0].split()[2:5]]) for text in texts[1:]
    ]
    scores = _compute_similarities(spark, lexicon, texts[1:], edited)
    assert 0 < min(scores) and max(scores) < 1


def test_unrelated_texts_share_no_signature_even_with_few_lexicon_terms(
    spark, texts, lexicon
):
    mixed_texts = [
        *texts,
        "",
        "the",
        "the of",
        "unheard",
        texts[0][:12],
        texts[0][:12] + " more",
    ]
    assert set(
        _compute_similarities(
            spark, lexicon, mixed_texts, mixed_texts[1:] + mixed_texts[:1]
        )
    ) == {0}


@pytest.mark.parametrize("group_sizes", [[100], [200, 200], [1800]])
def test_near_duplicates_match_regardless_of_corpus_fraction(spark, texts, group_sizes):
    rng, groups = random.Random(1), []
    for size in group_sizes:
        # Synthetic near-duplicates: each replaces two words of the same original text.
        original = random_words(rng, 300)
        edits = [
            dict(zip(rng.sample(range(300), 2), random_words(rng, 2, 5000)))
            for _ in range(size)
        ]
        groups.append(
            ["the of " + " ".join(map(e.get, range(300), original)) for e in edits]
        )
    duplicates = [text for group in groups for text in group]
    neighbours = [text for group in groups for text in group[1:] + group[:1]]
    lexicon = build_lexicon(make_documents(spark, texts + duplicates).repartition(3))
    assert min(_compute_similarities(spark, lexicon, duplicates, neighbours)) > 0
    assert (
        mean(_compute_similarities(spark, lexicon, duplicates, neighbours, resemblance))
        > 0.9
    )

    other_texts = [
        duplicates[0].removeprefix("the of "),
        *texts,
        *(group[0] for group in groups[1:]),
    ]
    without_stop_words, *unrelated = _compute_similarities(
        spark, lexicon, duplicates[:1] * len(other_texts), other_texts
    )
    assert without_stop_words == 1 and set(unrelated) == {0}


def test_resemblance_estimates_jaccard_similarity_for_short_and_long_texts(spark):
    cases = [
        (size, similarity) for size in (40, 600) for similarity in (0, 0.2, 0.5, 0.8, 1)
    ]
    texts, other_texts = [], []
    for pair_id, (size, similarity) in enumerate(cases * 60):
        terms = [f"t{pair_id}x{i}" for i in range(size)]
        n_exclusive = round(size * (1 - similarity) / 2)
        texts.append(" ".join(terms[n_exclusive:]))
        other_texts.append(" ".join(terms[: size - n_exclusive]))
    lexicon = build_lexicon(make_documents(spark, (texts + other_texts) * 2))
    scores = _compute_similarities(spark, lexicon, texts, other_texts, resemblance)
    for case_index, (_, similarity) in enumerate(cases):
        tolerance = 0.08 if 0 < similarity < 1 else 0
        assert mean(scores[case_index :: len(cases)]) == pytest.approx(
            similarity, abs=tolerance
        )


@pytest.mark.parametrize("condition", ["true", "false"])
def test_joined_and_broadcast_lexicon_give_same_fingerprints(
    spark, texts, lexicon, condition
):
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, *texts[:20], " ".join(texts * 3)] * 2)
    )
    broadcast_df = add_fingerprints(docs, lexicon.filter(condition))
    joined_df = add_fingerprints(docs, lexicon.filter(condition), broadcast_terms=-1)
    expected = rows_of(broadcast_df, "doc_id", "fingerprint")
    assert rows_of(joined_df, "doc_id", "fingerprint") == expected
    fingerprints = [fingerprint for _, fingerprint in expected]
    assert fingerprints[:33] == fingerprints[33:] and fingerprints[0] == fingerprints[1]
    assert_preserves_conflicting_columns(joined_df, [])


def test_empty_corpus_gives_empty_lexicon_and_no_fingerprints(spark):
    lexicon = build_lexicon(make_documents(spark, []))
    assert (
        lexicon.collect()
        == add_fingerprints(make_documents(spark, []), lexicon).collect()
        == []
    )
