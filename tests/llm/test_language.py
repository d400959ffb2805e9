"""Tests use synthetic languages built from random syllables, mostly shared by related languages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise.llm import queries
from lanewise.llm.language import fit_language_model, identify_languages
from lanewise.sources.tables import table_path
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    make_documents,
    with_conflicting_columns,
)
from tests.support import rows_of

SYLLABLES = {
    "es": "la de co ra mi to ción ue".split(),
    "pt": "la de co ra mi to ção nh".split(),
    "da": "sk og er hv en st øj æg".split(),
    "sv": "sk og er hv en st öj äck".split(),
    "zz": "жи да ко вл".split(),
}


def _random_text(rng: random.Random, lang: str, n_words: int = 30) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


def _make_corpus(spark, seed: int):
    rng = random.Random(seed)
    return make_documents(
        spark, [_random_text(rng, lang) for lang in [*SYLLABLES] * 30], [*SYLLABLES]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(_make_corpus(spark, 0), examples_per_side=20)


def test_distinguishes_language_families_and_related_languages(spark, model):
    assert model.languages == [["da", "sv"], ["es", "pt"], ["zz"]]
    assert model.weights.shape[1] == 3 + 1 + 1
    predictions = identify_languages(_make_corpus(spark, 1), model).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_model_is_invariant_to_duplicates_and_partitioning(spark, model):
    duplicated_df = _make_corpus(spark, 0).union(_make_corpus(spark, 0)).repartition(5)
    refitted = fit_language_model(duplicated_df, examples_per_side=20)
    np.testing.assert_array_equal(refitted.weights, model.weights)


def test_uses_full_text_and_marks_text_without_letters_undetermined(spark, model):
    rng = random.Random(2)
    long_text = _random_text(rng, "es", 3000) + " " + _random_text(rng, "sv", 90_000)
    texts = [long_text, None, "", "12 -- ?\u0301", "ж"]
    result_df = identify_languages(
        with_conflicting_columns(make_documents(spark, texts)), model
    )
    assert [lang for _, lang in rows_of(result_df, "doc_id", "lang_pred")] == [
        "sv",
        *["und"] * 3,
        "zz",
    ]
    assert rows_of(result_df.filter("lang_pred = 'und'"), "score") == [(0,)] * 3
    assert_preserves_conflicting_columns(result_df, ["score"])


@pytest.mark.parametrize(("label", "expected"), [("en", ("en", 1)), (None, ("und", 0))])
def test_handles_single_language_or_unlabeled_training_data(spark, label, expected):
    docs = make_documents(spark, ["some words"], [label])
    result_df = identify_languages(docs, fit_language_model(docs))
    assert rows_of(result_df, "lang_pred", "score") == [expected]


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = queries.load(spark, sample_dir, "documents")
    masked_lang = F.expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    docs.withColumn("lang", masked_lang).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    result_df = (
        queries.document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert np.mean([row.lang == row.lang_pred for row in result_df.collect()]) > 0.98
