"""Interleave sources in target proportions using Pfair scheduling (Baruah et al., 1996).

Time is divided into slots of one block each. Block ``j`` of a source with share ``w`` is released
at ``floor(j / w)`` with deadline ``ceil((j + 1) / w)``, and each slot is assigned to the released
block with the earliest deadline. After any number of slots, every source deviates from its share by
less than one block. Sorting by deadline alone would let a high-weight source exceed this bound.

With integer weights, the schedule's period is the sum of the weights. Only one period is computed,
and each block's slot is derived from its index with a join and arithmetic. A period can be as long
as the corpus, so it is split into segments that are scheduled in parallel. Only built-in Spark
functions are used.
"""

import json
import math
from collections.abc import Mapping
from fractions import Fraction
from numbers import Rational
from types import EllipsisType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.columns import pack_row, named, unpack_row
from lanewise.llm.ranking import with_shuffled_rank
from lanewise.operators.joins import broadcast_if_small
from lanewise.sources.workspace import checkpoint

MAX_FLOAT_PARTS = 10_000
SEGMENT_SLOTS = 1024

Source = str | None | EllipsisType

# An event with a block enqueues it. An event with a null block assigns a slot to the queued block
# with the earliest deadline.
_EARLIEST_DEADLINE_FIRST = """
    aggregate(
        events,
        named_struct('waiting', waiting, 'served', cast(array() as array<bigint>)),
        (state, event) -> if(
            event.block is not null,
            named_struct(
                'waiting', concat(state.waiting, array(event.block)), 'served', state.served
            ),
            transform(array(array_min(state.waiting)), chosen -> named_struct(
                'waiting', array_remove(state.waiting, chosen),
                'served', if(event.now < start, state.served, concat(state.served, array(chosen)))
            ))[0]
        ),
        state -> state.served
    )
"""


def compute_tempered_weights(
    docs: DataFrame,
    exponent: float = 0.5,
    source_col: str = "source",
    resolution: int = 4096,
    block_rows: int = 1,
) -> dict[Source, Fraction]:
    """Compute target weights that downsample large sources and keep all others in full.

    A source with ``n`` documents gets a quota of ``min(n, m * (n / m) ** exponent)``, where ``m``
    is the document-weighted median source size. Quotas are rounded up to a multiple of the
    mixture's ``block_rows``. Each weight is the exact quota in units of about ``1 / resolution`` of
    the total. Sources smaller than one unit that are not downsampled are pooled with the null
    source under the key ``None``. If the null source is downsampled, they are pooled under ``...``
    instead, so that they are not downsampled with it.
    """
    counts_df = docs.groupBy(named(source_col).cast("string").alias("source")).count()
    median = counts_df.selectExpr("percentile(count, 0.5, count)").scalar()
    tempered_count = F.greatest(
        F.round(median * (F.col("count") / median) ** exponent), F.lit(1)
    )
    quotas_df = counts_df.withColumn(
        "allowance", F.least("count", tempered_count).cast("bigint")
    )
    is_downsampled = F.col("allowance") < F.col("count")
    unit_size, null_is_downsampled = quotas_df.agg(
        F.ceil(F.sum("allowance") / resolution),
        F.bool_or(is_downsampled & F.isnull("source")),
    ).first()
    if unit_size is None:
        return {None: Fraction(1)}
    should_pool = ~is_downsampled & (
        F.isnull("source") | (F.col("allowance") < unit_size)
    )
    pooled_quotas_df = quotas_df.groupBy(
        should_pool, F.when(~should_pool, F.col("source"))
    ).agg(F.sum("allowance"))
    pool_key = ... if null_is_downsampled else None
    return {
        pool_key if is_pool else source: Fraction(
            _ceil_div(quota, block_rows) * block_rows, unit_size
        )
        for is_pool, source, quota in pooled_quotas_df.collect()
    }


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def _mul_div_sql(value: str, multiplier: str, divisor: str, up: bool = False) -> str:
    """Build SQL for ``value * multiplier / divisor``, rounded down unless ``up`` is set.

    Uses decimal arithmetic because the product may exceed 64 bits.
    """
    rounding = f" + {divisor} - 1" if up else ""
    return f"((cast({value} as decimal(19)) * {multiplier}{rounding}) div {divisor})"


def _bigint_array_literal(values: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def _to_integer_weights(
    weights: Mapping[Source, float | Fraction],
) -> dict[Source, int]:
    """Scale the positive weights to the smallest integers in the same ratio, ordered by source."""
    if any(weight < 0 for weight in weights.values()) or not any(weights.values()):
        raise ValueError("Weights must not be negative, and one must be positive.")
    sources = sorted(
        filter(weights.get, weights), key=lambda s: (not isinstance(s, str), str(s))
    )
    is_exact = all(isinstance(weights[source], Rational) for source in sources)
    ratios = [Fraction(weights[source]) for source in sources]
    if not is_exact:
        ratios = [ratio.limit_denominator(MAX_FLOAT_PARTS**2) for ratio in ratios]
    total = sum(ratios)
    shares = [ratio / total for ratio in ratios] if all(ratios) else []
    period = math.lcm(*(share.denominator for share in shares))
    if not is_exact and (not shares or period > MAX_FLOAT_PARTS):
        raise ValueError(
            f"Give integers or fractions, or round the weights to {MAX_FLOAT_PARTS} parts in all."
        )
    return {source: int(share * period) for source, share in zip(sources, shares)}


def _build_period_schedule(
    spark: SparkSession, weights: list[int], last_blocks: list[int]
) -> DataFrame:
    """Return the ``offset`` within the period of the ``turn``-th slot of each ``stream``.

    The schedule extends at least to each stream's entry in ``last_blocks``.

    The weights determine the queue length at any slot, but its contents depend on earlier slots.
    Each segment therefore starts with a warm-up, which assumes that the blocks with the latest
    deadlines are queued. Once those deadlines pass, the assumption no longer affects the result.
    The warm-up need not span the lowest-weight stream's window: a block whose deadline is after
    all others really is queued, as assumed.
    """
    period, n_streams = sum(weights), len(weights)
    warmup_slots = _ceil_div(period, sorted(weights)[:2][-1]) + 1
    segment_size = max(SEGMENT_SLOTS, warmup_slots)
    last_deadline = max(
        _ceil_div((n + 1) * period, w) for n, w in zip(last_blocks, weights)
    )
    n_slots = min(period, last_deadline)
    n_partitions = min(
        _ceil_div(n_slots, segment_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def n_released_sql(slot: str) -> str:
        return _mul_div_sql(slot, "w", "period", up=True)

    def priority_sql(block: str) -> str:
        return (
            f"{_mul_div_sql(f'{block} + 1', 'period', 'w', up=True)} * {n_streams} + i"
        )

    last_released_sql = f"transform(weights, (w, i) -> {priority_sql(n_released_sql('origin') + ' - 1')})"
    n_waiting_sql = (
        f"aggregate(weights, -origin, (n, w) -> n + {n_released_sql('origin')})"
    )
    releases_sql = f"""flatten(transform(weights, (w, i) -> transform(
        sequence({n_released_sql("origin")}, {n_released_sql("stop")}),
        j -> struct({_mul_div_sql("j", "period", "w")} as now, 0 as step, {priority_sql("j")} as block)
    )))"""
    slots_sql = """transform(
        sequence(origin, stop - 1), t -> struct(t as now, 1 as step, bigint(null) as block)
    )"""
    turn_sql = _mul_div_sql(f"block div {n_streams}", "weight", "period") + " - 1"
    return (
        spark.range(0, n_slots, segment_size, n_partitions)
        .selectExpr(
            f"greatest(id - {warmup_slots}, 0) as origin",
            "id as start",
            f"least(id + {segment_size}, {n_slots}) as stop",
            f"{period}L as period",
        )
        .withColumn("weights", _bigint_array_literal(weights))
        .withColumn(
            "waiting",
            F.expr(
                f"slice(sort_array({last_released_sql}, false), 1, int({n_waiting_sql}))"
            ),
        )
        .withColumn(
            "events", F.expr(f"sort_array(concat({releases_sql}, {slots_sql}))")
        )
        .selectExpr(
            "start",
            "period",
            f"posexplode({_EARLIEST_DEADLINE_FIRST}) as (place, block)",
        )
        .withColumn("stream", F.expr(f"int(block % {n_streams})"))
        .withColumn("weight", F.get(_bigint_array_literal(weights), "stream"))
        .selectExpr("stream", f"{turn_sql} as turn", "start + place as offset")
    )


def _with_slots(blocks_df: DataFrame, schedule_df: DataFrame, period: int) -> DataFrame:
    """Add the ``slot`` per ``stream`` and ``block``. ``schedule_df`` has up to ``period`` rows."""
    return (
        blocks_df.withColumn("turn", F.expr("block % weight"))
        .join(schedule_df, ["stream", "turn"], "left")
        .withColumn("slot", F.expr(f"(block div weight) * {period} + offset"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float | Fraction],
    block_rows: int = 1,
    source_col: str = "source",
    id_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Assign row positions that interleave the sources in proportion to ``weights``.

    Each source is shuffled by a hash of its ids and split into blocks of ``block_rows``; its last
    block may be partial. These columns are added, overwriting any with the same names:

    - ``target_share``, ``block``: the source's share and the row's block index within the source.
    - ``release``, ``deadline``, ``slot``: the block's scheduling window and its slot within it.
    - ``position``: a unique sort key.
    - ``in_mix``: whether the slot precedes the first slot whose source is exhausted. These rows
      form the longest mixture that meets the targets without repeating a document.

    The key ``None`` sets the combined weight of the null source and all unlisted sources. Rows
    without a positive weight have ``in_mix`` set to false and nulls in the other added columns.
    Deadline ties are broken by source name. Duplicate rows and rows with null ids each get their
    own position. Empty input produces empty output.

    The key ``...`` weights unlisted sources separately from the null source. Integer and fraction
    weights are met exactly. Float weights must reduce to integers that sum to at most
    ``MAX_FLOAT_PARTS``.
    """
    if block_rows < 1:
        raise ValueError("A block must hold at least one row.")
    spark = docs.sparkSession
    int_weights = _to_integer_weights(weights)
    period = sum(int_weights.values())
    stream_weights = list(int_weights.values())
    unweighted_stream = len(int_weights)
    stream_by_source = dict.fromkeys(weights, unweighted_stream) | {
        source: i for i, source in enumerate(int_weights)
    }
    null_stream = stream_by_source.pop(None, unweighted_stream)
    default_stream = F.when(F.isnull("source"), null_stream).otherwise(
        stream_by_source.pop(..., null_stream)
    )
    single_row_df = spark.range(1, numPartitions=1)
    stream_entries = F.explode(
        F.from_json(F.lit(json.dumps(stream_by_source)), "map<string, int>")
    )
    rows_df = (
        pack_row(docs, source=named(source_col).cast("string"), id=named(id_col))
        .join(
            F.broadcast(single_row_df.select(stream_entries.alias("source", "stream"))),
            "source",
            "left",
        )
        .withColumn("stream", F.coalesce("stream", default_stream))
    )
    weight = F.get(_bigint_array_literal(stream_weights), "stream")
    row_counts = dict(rows_df.groupBy("stream").count().collect())
    n_blocks = [
        _ceil_div(row_counts.get(stream, 0), block_rows)
        for stream in range(len(int_weights))
    ]
    schedule_df = broadcast_if_small(
        checkpoint(_build_period_schedule(spark, stream_weights, n_blocks))
    )

    streams_df = single_row_df.select(
        F.posexplode(_bigint_array_literal(n_blocks)).alias("stream", "block")
    )
    first_missing_df = streams_df.withColumn("weight", weight)
    cutoff_slot = (
        _with_slots(first_missing_df, schedule_df, period).agg(F.min("slot")).first()[0]
    )

    blocks_df = with_shuffled_rank(rows_df, "stream", "id", seed).withColumns(
        {
            "weight": weight,
            "block": F.when(weight > 0, F.expr(f"rank div {block_rows}")),
        }
    )
    output_cols = {
        "target_share": F.col("weight") / period,
        "block": F.col("block"),
        "release": F.expr(_mul_div_sql("block", str(period), "weight")),
        "deadline": F.expr(_mul_div_sql("block + 1", str(period), "weight", up=True)),
        "slot": F.col("slot"),
        "position": F.expr(f"slot * {block_rows} + rank % {block_rows}"),
        "in_mix": F.expr(f"nvl(slot < {cutoff_slot}, false)"),
    }
    return unpack_row(
        _with_slots(blocks_df, schedule_df, period).withColumns(output_cols),
        *output_cols,
    )
