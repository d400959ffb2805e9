"""Exact top-k inner-product search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards of bounded size. Each
(block, shard) pair is processed in one task, which multiplies them tile by tile and keeps ``k``
candidates per query by partial selection. The partial results are merged with a tree aggregation,
which avoids collecting all of a query's scores in one place or materializing a row per vector pair.
Each pass searches only a few blocks, so shuffle data on disk stays within a fixed multiple of the
candidate data size regardless of the number of queries.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lanewise.llm.columns import named
from lanewise.sources.workspace import checkpoint

_SCORES_PER_TILE = 2**21
_MAX_SCORE = 2**63 - 1


def _select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    vectors = df.select(
        named(id_col).cast("bigint").alias("id"),
        named(vector_col).cast(f"array<{element_type}>").alias("vector"),
    )
    return vectors.filter(
        "id is not null and forall(vector, x -> abs(double(x)) < double('inf'))"
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to ``width``."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def _score_tiles(queries: np.ndarray, shard: np.ndarray):
    """Yield inner products with the whole shard, one tile of queries at a time.

    Integer inputs use floating-point BLAS only when every partial sum is exactly representable.
    """
    left = queries.astype(np.float64)
    right = shard.astype(np.float64).T
    is_integer = queries.dtype.kind == "i"
    sum_bound = (
        len(right) * float(abs(left).max(initial=0)) * float(abs(right).max(initial=0))
    )
    if is_integer and sum_bound >= 2**53:
        left = queries.astype(object)
        right = shard.astype(object).T
    tile_rows = max(1, _SCORES_PER_TILE // len(shard))
    for start in range(0, len(left), tile_rows):
        scores = left[start : start + tile_rows] @ right
        if scores.dtype == object:
            scores = scores.clip(-_MAX_SCORE, _MAX_SCORE)
        yield scores.astype(np.int64) if is_integer else np.fmax(scores, -np.inf)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's top ``k`` column indices, not sorted by score. Ties favor lower indices."""
    cutoff = np.partition(scores, -k, axis=1)[:, -k, None]
    mask = scores >= cutoff
    n_excess = mask.sum(axis=1) - k
    for row in np.flatnonzero(n_excess):
        tied_indices = np.flatnonzero(scores[row] == cutoff[row])
        mask[row, tied_indices[-n_excess[row] :]] = False
    return np.nonzero(mask)[1].reshape(-1, k)


def _search_shard(queries: pa.Table, shard: pa.Table, k: int, width: int) -> pa.Table:
    """Return each query's top ``k`` candidates in one shard as parallel lists of ids and scores."""
    k = min(k, len(shard))
    queries = queries.slice(0, None if k else 0)
    shard = shard.sort_by("id")
    candidates = _to_padded_matrix(shard["vector"], width)
    indices = [np.empty((0, k), np.int64)]
    scores = [np.empty((0, k), candidates.dtype)]
    if len(queries):
        for tile in _score_tiles(
            _to_padded_matrix(queries["vector"], width), candidates
        ):
            indices.append(_top_k_indices(tile, k))
            scores.append(np.take_along_axis(tile, indices[-1], axis=1))
    offsets = pa.array(np.arange(len(queries) + 1) * k, pa.int32())
    ids = shard["id"].to_numpy()[np.concatenate(indices)]
    return pa.table(
        {
            "query_id": queries["id"],
            "shard": np.repeat(shard["shard"].to_numpy()[:1], len(queries)),
            "ids": pa.ListArray.from_arrays(offsets, ids.ravel()),
            "scores": pa.ListArray.from_arrays(offsets, np.concatenate(scores).ravel()),
        }
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions))


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    n_partitions: int,
    target_col: str,
    target_ids: range,
):
    """Deduplicate and hash-partition by id, then replicate to the other side's ``target_ids``."""
    return (
        vectors.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn(partition_col, _hash_partition_id(n_partitions))
        .withColumn(
            target_col, F.expr(f"explode(sequence({target_ids[0]}L, {target_ids[-1]}))")
        )
        .groupBy("block", "shard")
    )


def _merge_top_k(
    shard_hits: DataFrame, n_shards: int, k: int, fan_in: int
) -> DataFrame:
    """Merge per-shard hits, ``fan_in`` shards at a time, into one best-first list per query."""
    while True:
        shard_hits = shard_hits.groupBy(
            "query_id", F.expr(f"shard div {fan_in} as shard")
        ).agg(F.expr(f"slice(sort_array(flatten(collect_list(hits))), 1, {k}) as hits"))
        n_shards = math.ceil(n_shards / fan_in)
        if n_shards == 1:
            return shard_hits


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    block_values: int = 2**21,
    fan_in: int = 64,
    blocks_per_pass: int = 4,
) -> DataFrame:
    """Find each query's top ``k`` candidates by inner product.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Ranks start at 1, ties favor the
    smaller id, and all candidates are returned if there are fewer than ``k``. ``exclude_self``
    drops the candidate with the query's own id. Integer vectors produce exact integer scores that
    saturate at 64 bits; other types produce doubles. Shorter vectors are zero-padded.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the smallest vector. Other columns are ignored, and the result is
    empty if either input is empty. Each block or shard holds about ``block_values`` components, and
    each pass shuffles about ``2 * blocks_per_pass + 1`` times the candidate data. Neither setting
    affects the result.
    """
    if min(k, blocks_per_pass) < 1 or fan_in < 2:
        raise ValueError(
            "k and blocks_per_pass must be at least 1, and fan_in at least 2."
        )
    dtypes = [
        df.schema[vector_col].dataType.elementType for df in (queries, candidates)
    ]
    element_type = (
        "bigint" if all(isinstance(t, IntegralType) for t in dtypes) else "double"
    )
    queries, candidates = (
        _select_valid_vectors(df, id_col, vector_col, element_type)
        for df in (queries, candidates)
    )
    shapes = [
        df.selectExpr(
            "count(*) as n", "coalesce(max(size(vector)), 0) as width"
        ).first()
        for df in (queries, candidates)
    ]
    width = max(1, *(shape.width for shape in shapes))
    n_blocks, n_shards = (
        max(1, math.ceil(shape.n * width / block_values)) for shape in shapes
    )

    search = partial(_search_shard, k=k + exclude_self, width=width)
    hits_expr = (
        "zip_with(scores, ids, (score, id) -> named_struct('loss', -score, 'id', id))"
    )
    if exclude_self:
        hits_expr = f"filter({hits_expr}, hit -> hit.id != query_id)"

    def search_blocks(blocks: range) -> DataFrame:
        pass_queries = queries.filter(
            _hash_partition_id(n_blocks).between(blocks[0], blocks[-1])
        )
        shard_hits = (
            _partition_and_replicate(
                pass_queries, "block", n_blocks, "shard", range(n_shards)
            )
            .cogroup(
                _partition_and_replicate(candidates, "shard", n_shards, "block", blocks)
            )
            .applyInArrow(
                lambda block, shard: search(block, shard),
                f"query_id bigint, shard bigint, ids array<bigint>, scores array<{element_type}>",
            )
        )
        shard_hits = shard_hits.selectExpr("query_id", "shard", f"{hits_expr} as hits")
        return _merge_top_k(shard_hits, n_shards, k, fan_in)

    starts = range(0, n_blocks, blocks_per_pass)
    *earlier_passes, last_pass = (
        range(start, min(start + blocks_per_pass, n_blocks)) for start in starts
    )
    top_hits = reduce(
        DataFrame.union,
        map(checkpoint, map(search_blocks, earlier_passes)),
        search_blocks(last_pass),
    )
    return top_hits.selectExpr(
        "query_id", "posexplode(hits) as (place, hit)"
    ).selectExpr(
        "query_id", "place + 1 as rank", "hit.id as vec_id", "-hit.loss as score"
    )
