import math
import random
from collections import Counter
from fractions import Fraction
from statistics import median

import pytest

from lanewise.llm import mixing, queries
from lanewise.llm.mixing import mix_sources, compute_tempered_weights
from lanewise.sources.tables import create_small_dataframe, table_path
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import rows_of


def _make_corpus(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_small_dataframe(
        spark, enumerate(sources), "doc_id bigint, source string"
    )


def _simulate_schedule(weights: dict, block_counts: dict) -> list[str]:
    """Simulate earliest-deadline-first (EDF) scheduling until a source is exhausted."""
    shares = {
        source: Fraction(w, sum(weights.values())) for source, w in weights.items()
    }
    order, scheduled = [], Counter()
    while True:
        released = [
            s for s in shares if math.floor(scheduled[s] / shares[s]) <= len(order)
        ]
        source = min(
            released, key=lambda s: (math.ceil((scheduled[s] + 1) / shares[s]), s)
        )
        if scheduled[source] == block_counts[source]:
            return order
        scheduled[source] += 1
        order.append(source)


@pytest.mark.parametrize("seed", range(3))
def test_schedule_matches_edf_and_prefixes_are_within_one_block_of_target(spark, seed):
    rng = random.Random(seed)
    weights = {"heavy": 61, **{f"light{i}": rng.randint(1, 7) for i in range(12)}}
    block_counts = {
        source: 3 * weight + rng.randrange(9) for source, weight in weights.items()
    }
    corpus = _make_corpus(spark, {source: 2 * n for source, n in block_counts.items()})
    rows = mix_sources(corpus, weights, block_rows=2).orderBy("position").collect()
    assert sorted(row.doc_id for row in rows) == list(
        range(2 * sum(block_counts.values()))
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)

    selected_rows = [row for row in rows if row.in_mix]
    assert [row.position for row in selected_rows] == list(range(len(selected_rows)))
    assert [row.source for row in selected_rows[::2]] == _simulate_schedule(
        weights, block_counts
    )
    scheduled = Counter()
    for n_slots, row in enumerate(selected_rows[::2], 1):
        scheduled[row.source] += 1
        for source, weight in weights.items():
            assert (
                abs(
                    scheduled[source]
                    - Fraction(weight * n_slots, sum(weights.values()))
                )
                < 1
            )


def test_order_depends_on_seed_but_not_partitioning(spark):
    corpus = _make_corpus(spark, {"a": 70, "b": 30})
    weights = {"a": 0.7, "b": 0.3}
    baseline = rows_of(mix_sources(corpus, weights).filter("in_mix"))
    assert len(baseline) == 100
    assert rows_of(mix_sources(corpus.repartition(7), weights)) == baseline
    assert rows_of(mix_sources(corpus, weights, seed=1)) != baseline


def test_handles_null_unlisted_and_zero_weight_sources_and_duplicate_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, None), (3, "unnamed"), (4, "off")]
    corpus = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, source string")
    )
    pooled_df = mix_sources(corpus, {"a": 1, "off": 0, None: 1})
    assert rows_of(pooled_df.filter("in_mix"), "position") == [(0,), (1,), (2,), (3,)]
    assert rows_of(pooled_df.filter("not in_mix"), "source", "slot") == [("off", None)]
    assert_preserves_conflicting_columns(pooled_df, ["block", "slot", "position"])
    excluded_df = mix_sources(corpus, {"a": 1}).filter("not in_mix")
    assert rows_of(excluded_df, "source", "slot") == [
        (None, None),
        ("off", None),
        ("unnamed", None),
    ]


def test_tempering_downsamples_large_source_and_pools_small_sources(spark):
    sizes = {
        "hot": 400,
        **{f"mid{i}": 100 for i in range(6)},
        **{f"t{i}": 1 for i in range(20)},
    }
    corpus = _make_corpus(spark, sizes)
    weights = compute_tempered_weights(corpus, resolution=82)
    assert weights == {"hot": 20, **{f"mid{i}": 10 for i in range(6)}, None: 2}
    counts_df = mix_sources(corpus, weights).filter("in_mix").groupBy("source").count()
    assert dict(counts_df.collect()) == pytest.approx(sizes | {"hot": 200}, abs=1)


def _count_selected_by_source(mixed_df) -> dict:
    return dict(mixed_df.filter("in_mix").groupBy("source").count().collect())


def test_keeps_all_rows_of_small_sources_mixed_with_large_sources(spark, tmp_path):
    sizes = {"tiny": 3, None: 2, "small": 19, **{f"large{i}": 2000 for i in range(20)}}
    corpus = _make_corpus(spark, sizes)
    assert (
        _count_selected_by_source(mix_sources(corpus, compute_tempered_weights(corpus)))
        == sizes
    )
    corpus.write.parquet(table_path(str(tmp_path), "documents"))
    assert (
        _count_selected_by_source(queries.source_mixture(spark, str(tmp_path))) == sizes
    )


@pytest.mark.parametrize("n_null", [1, 900])
def test_period_matches_exact_quotas_for_thousands_of_sources(spark, n_null):
    sizes = {None: n_null, **{f"s{i}": 1 + i % 7 for i in range(7000)}}
    corpus = _make_corpus(spark, sizes)
    median_size = median(size for size in sizes.values() for _ in range(size))
    quotas = {
        source: min(n, round(math.sqrt(median_size * n))) for source, n in sizes.items()
    }
    mixed_df = mix_sources(corpus, compute_tempered_weights(corpus))
    assert (
        _count_selected_by_source(mixed_df.filter(f"slot < {sum(quotas.values())}"))
        == quotas
    )


@pytest.mark.parametrize("seed", range(3))
def test_segmented_period_matches_single_edf_schedule(spark, monkeypatch, seed):
    monkeypatch.setattr(mixing, "SEGMENT_SLOTS", 1)
    rng = random.Random(seed)
    weights = {
        "big": 9001,
        "tiny": 1 + seed,
        **{f"s{i}": rng.randint(40, 900) for i in range(9)},
    }
    mixed_df = mix_sources(_make_corpus(spark, weights), weights).filter("in_mix")
    assert rows_of(mixed_df, "slot", "source") == list(
        enumerate(_simulate_schedule(weights, weights))
    )


@pytest.mark.parametrize(
    "weights", [{}, {"a": 0}, {"a": -1, "b": 2}, {"a": 1, "b": math.pi}]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        mix_sources(_make_corpus(spark, {}), weights)
