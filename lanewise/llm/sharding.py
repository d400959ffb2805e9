"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring, and a key maps to the first node at or after its
hash. Once a shard is full, keys overflow clockwise to the next node whose shard has capacity.

All keys on the arc between two adjacent nodes share a probe sequence. Spark therefore counts the
rows per arc, and the driver plans assignments from those counts, whose number depends only on the
ring size. Each row then looks up its shard by its arc and its rank within that arc.
"""

import math
from collections.abc import Iterator, Mapping

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.columns import pack_row, named, unpack_row
from lanewise.llm.ranking import with_shuffled_rank
from lanewise.sources.tables import create_small_dataframe

MAX_RING_POINTS = 2**20
_RING_BITS = 63


def build_hash_ring(n_shards: int, virtual_nodes: int) -> list[tuple[int, int, int]]:
    """Return sorted (position, shard, replica) nodes. Adding shards never moves existing nodes."""
    return sorted(
        (xxhash.xxh3_64_intdigest(f"{shard}/{replica}".encode()) >> 1, shard, replica)
        for shard in range(n_shards)
        for replica in range(virtual_nodes)
    )


def _with_arcs(df: DataFrame, ring: list[tuple[int, int, int]]) -> DataFrame:
    """Add the ``arc`` of each ``position`` using a binned range join, about one bin per node."""
    shift = _RING_BITS - len(ring).bit_length()
    arc_ends = [*(position for position, _, _ in ring), 2**_RING_BITS - 1]
    grid_rows = [
        (cell, prev_end, end, arc % len(ring))
        for arc, (prev_end, end) in enumerate(zip([-1, *arc_ends], arc_ends))
        for cell in range((prev_end + 1) >> shift, (end >> shift) + 1)
    ]
    grid = create_small_dataframe(
        df.sparkSession, grid_rows, "cell long, after long, end long, arc int"
    )
    join_condition = F.expr(
        f"cell = position >> {shift} and after < position and position <= end"
    )
    return df.join(F.broadcast(grid), join_condition).select(*df.columns, "arc")


def _compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    base_capacity, remainder = divmod(n_rows + math.ceil(n_rows * slack), n_shards)
    return [base_capacity + (shard < remainder) for shard in range(n_shards)]


def _plan_shard_assignments(
    ring: list[tuple[int, int, int]], counts: Mapping[int, int], capacities: list[int]
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (arc, first rank, row count, shard, first slot) for each assigned range of rows.

    All rows that fit in their primary shard are assigned before any overflow. Arcs are processed in
    replica order, so the same few arcs overflow across runs.
    """
    loads = [0] * len(capacities)
    assigned = dict.fromkeys(counts, 0)
    ordered_arcs = sorted(counts, key=lambda arc: (ring[arc][2], ring[arc][1]))
    for probe_offsets in (range(1), range(1, len(ring))):
        for arc in ordered_arcs:
            for offset in probe_offsets:
                if assigned[arc] == counts[arc]:
                    break
                shard = ring[(arc + offset) % len(ring)][1]
                if n_rows := min(
                    counts[arc] - assigned[arc], capacities[shard] - loads[shard]
                ):
                    yield arc, assigned[arc], n_rows, shard, loads[shard]
                    assigned[arc] += n_rows
                    loads[shard] += n_rows


def assign_shards(
    df: DataFrame,
    n_shards: int,
    id_col: str = "doc_id",
    key_col: str | None = None,
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Total capacity is ``1 + slack`` times the row count, split evenly across shards. With no slack,
    shard row counts differ by at most one. With more slack, fewer rows are reassigned when shards
    or rows are added.

    The shard key is the id unless ``key_col`` names another column, such as a host. Rows with the
    same key are colocated until their shard is full, and hot keys are ranked by row id across many
    tasks. Null is a valid key, and duplicate rows each get their own slot. Existing ``shard`` and
    ``slot`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    if (
        min(n_shards, virtual_nodes) < 1
        or n_shards * virtual_nodes > MAX_RING_POINTS
        or slack < 0
    ):
        raise ValueError(
            f"The ring needs 1 to {MAX_RING_POINTS} points, and no negative slack."
        )
    ring = build_hash_ring(n_shards, virtual_nodes)
    position = F.shiftrightunsigned(
        F.xxhash64(named(key_col or id_col)), 64 - _RING_BITS
    )
    rows_with_arcs = _with_arcs(pack_row(df, id=named(id_col), position=position), ring)

    counts = dict(rows_with_arcs.groupBy("arc").count().collect())
    assignments = create_small_dataframe(
        df.sparkSession,
        _plan_shard_assignments(
            ring,
            counts,
            _compute_shard_capacities(sum(counts.values()), n_shards, slack),
        ),
        "arc int, first_rank long, n_rows long, shard int, first_slot long",
    )
    sharded = (
        with_shuffled_rank(rows_with_arcs, "arc", "id")
        .join(F.broadcast(assignments), "arc")
        .filter("rank >= first_rank and rank < first_rank + n_rows")
        .withColumn("slot", F.expr("first_slot + rank - first_rank"))
    )
    return unpack_row(sharded, "shard", "slot")


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot. ``path`` must not already exist."""
    df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
