import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise.llm import queries, scoring
from lanewise.llm.log_bilinear import CLASS_SIZE, N_SYMBOLS, LogBilinear, build_contexts
from lanewise.llm.scoring import TrainingConfig, score_documents
from lanewise.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    random_words,
)
from tests.support import rows_of


@pytest.fixture
def network() -> LogBilinear:
    rng = np.random.default_rng(0)
    model = LogBilinear(rng.integers(0, 9, N_SYMBOLS), context=2, dimensions=4)
    model.parameters += rng.normal(0, 0.4, model.parameters.shape)
    return model


def test_contexts_do_not_cross_document_boundaries():
    contexts = build_contexts(np.array([1, 2, 3, 4]), np.array([3, 1]), 2)
    assert contexts.tolist() == [
        [N_SYMBOLS] * 2,
        [1, N_SYMBOLS],
        [2, 1],
        [N_SYMBOLS] * 2,
    ]


def test_probabilities_sum_to_one_for_each_context(network):
    for context in ([N_SYMBOLS, N_SYMBOLS], [5, 77]):
        log_probs = network.log_probabilities(
            np.arange(N_SYMBOLS), np.tile(context, (N_SYMBOLS, 1))
        )
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_noise_contrastive_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    symbols = rng.integers(0, 200, (3, 5))
    contexts = rng.integers(0, 9, (3, 5, 2))
    valid_mask = rng.random((3, 5)) < 0.8
    noise_samples = rng.integers(0, 4, (3, 6)), rng.integers(0, 200, (3, 6))

    def objective(parameters: np.ndarray) -> float:
        embeddings, projection, *output_tables = network.tables(parameters)
        total = 0.0
        for group, position in zip(*np.nonzero(valid_mask)):
            predicted = np.append(
                embeddings[contexts[group, position]].ravel() @ projection, 1
            )
            targets = symbols[group, position] // CLASS_SIZE, symbols[group, position]
            for table, target, noise in zip(output_tables, targets, noise_samples):
                odds = np.exp(table @ predicted) / 6
                total -= np.log1p(1 / odds[target]) + np.log1p(odds[noise[group]]).sum()
        return total

    gradient = network.gradient(symbols, contexts, valid_mask, *noise_samples)
    for perturbation in rng.normal(size=(5, len(gradient))) * 1e-6:
        delta = objective(network.parameters + perturbation) - objective(
            network.parameters - perturbation
        )
        assert delta / 2 == pytest.approx(gradient @ perturbation, rel=1e-3)


def test_counts_and_base_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(scoring, "_CHUNK_BYTES", 20_000)
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(random_words(rng, n, 9000)) for n in [*[200] * 40, 50_000]),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "one more")]
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    )
    scored_rows = rows_of(score_documents(docs, F.col("doc_id") % 5 != 4))

    tokenized = [
        (i, [*(text or "").encode().lower().split(), None]) for i, text in rows
    ]
    counts = Counter(
        t for i, tokens in tokenized if i is not None and i % 5 != 4 for t in tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    assert len(scored_rows) == len(rows)
    for (i, held_out, *metrics, score) in scored_rows:
        tokens = dict(tokenized)[i]
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        n_in_vocab = sum(token in counts for token in tokens)
        assert held_out == (i is None or i % 5 == 4)
        assert metrics == [
            len(tokens),
            n_in_vocab,
            total,
            pytest.approx(base_score, rel=1e-12),
        ]
        assert -math.inf < score < 0


def test_shared_symbol_probability_is_split_by_word_frequency(spark):
    """An untrained model reduces to a unigram model with mass reserved for unseen words."""
    tokens = random_words(random.Random(0), 30_000, 8000)
    counts = Counter([*tokens, None])
    reserved = (
        sum(count == 1 for _, count in counts.most_common()[N_SYMBOLS * 3 // 4 :]) + 1
    )
    expected = sum(
        n * math.log10(n / (counts.total() + reserved)) for n in counts.values()
    )
    scores_df = score_documents(
        make_documents(spark, [" ".join(tokens)]), plan=TrainingConfig(learning_rate=0)
    )
    assert scores_df.first().score == pytest.approx(expected, rel=1e-6)


def test_averaged_replicas_learn_word_order_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(scoring, "_FAN_IN", 2)
    rng = random.Random(0)
    random_walks = [np.cumsum(rng.choices([1, 2], k=400)) % 90 for _ in range(900)]
    random_walks.append(rng.sample(list(random_walks[-1]), 400))
    docs = make_documents(
        spark, [" ".join(f"w{step}" for step in walk) for walk in random_walks]
    )
    baseline, repartitioned = (
        rows_of(
            score_documents(
                df, F.col("doc_id") < 899, plan=TrainingConfig(replica_tokens=40_000)
            )
        )
        for df in (docs, docs.repartition(5))
    )
    (*_, base_score, ordered_score), (*_, shuffled_score) = baseline[-2:]
    assert shuffled_score < base_score < 2 * ordered_score
    assert [row[-1] for row in repartitioned] == pytest.approx(
        [row[-1] for row in baseline], rel=1e-5
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores_df = queries.language_model_scores(spark, sample_dir).filter("held_out")
    docs = queries.load(spark, sample_dir, "documents")
    is_training = F.expr("crc32(string(doc_id)) % 7 != 2")
    untrained_df = score_documents(
        docs, is_training, plan=TrainingConfig(learning_rate=0)
    ).filter("held_out")
    score, base_score = scores_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > untrained_df.agg(F.sum("score")).first()[0] > base_score
