"""Exact Jaccard similarity self-join on word n-gram sets, using prefix trees.

1. Deduplicate documents with identical sets, keeping one representative.
2. Prefilter sets that provably have too many unshared n-grams to match any other set.
3. Keep only the shared n-grams of the remaining sets, in a global order with the rarest first.
4. Apply prefix filtering: similar sets must share a prefix token. Assign each set to its anchor,
   its most frequent prefix token, and replicate it to the anchors of sets sharing a prefix token.
5. Split each anchor's sets into blocks of bounded size. Each task builds a prefix tree from one
   block and probes it with another (``prefix_tree``).
6. Emit link counts and a spanning forest from each task, never all pairs, and merge the forests.

No step introduces false negatives. N-grams and sets are compared by hashes of at least 58 bits.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.columns import pack_row, named, unpack_row, to_utf8_bytes
from lanewise.llm.prefix_tree import find_similar_sets
from lanewise.llm.tasks import make_sliced_udf
from lanewise.operators.components import find_connected_components
from lanewise.operators.joins import broadcast_if_small, join_groups
from lanewise.sources.workspace import checkpoint

# The prefilter extends the prefix by a tenth of the required overlap and requires that many hits.
_PREFILTER_DIVISOR = 10
# Per-set overhead added to the token count when sizing blocks, which also bounds rows per block.
_SET_WEIGHT = 128


def shingle_set(text: bytes, n: int) -> np.ndarray:
    """Return sorted distinct word n-gram hashes. A text under ``n`` words forms one shingle."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - n + 1, 1)
    shingles = hashes[:n_shingles].copy()
    for start in range(1, min(n, len(words))):
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles ^= shingles >> np.uint64(29)
        shingles += hashes[start : start + n_shingles]
    ordered = np.sort(shingles.view(np.int64))
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _digest_shingles(shingles: np.ndarray) -> tuple[int, int]:
    high, low = np.frombuffer(xxhash.xxh3_128_digest(shingles), np.int64).tolist()
    return high, low


def _map_shingles(
    func: Callable[[np.ndarray], tuple], n: int, return_type: str
) -> Column:
    """Apply ``func`` to the n-gram set of the ``text`` column and return a struct column."""
    shingle_udf = make_sliced_udf(
        lambda texts: [func(shingle_set(text, n)) for text in texts.to_pylist()],
        return_type,
    )
    return shingle_udf(F.col("text"))


def _compute_document_digests(texts_df: DataFrame, n: int) -> DataFrame:
    """Return each ``doc_id`` with the ``size`` and digest (``high``, ``low``) of its n-gram set."""
    summary = _map_shingles(
        lambda s: (len(s), *_digest_shingles(s)), n, "size long, high long, low long"
    )
    return (
        texts_df.select("doc_id", summary.alias("summary"))
        .groupBy("doc_id")
        .agg(F.max("summary").alias("summary"))
        .select("doc_id", "summary.*")
    )


def _prefilter_sets(
    texts_df: DataFrame, sets_df: DataFrame, n: int, threshold: Fraction
) -> DataFrame:
    """Return the candidate sets that may be similar to another set.

    A set cannot match if more than ``(1 - threshold) * size`` of its n-grams are missing from the
    other. Checking only each set's smallest hashes prunes most such sets: two similar sets have
    their first ``h`` common hashes among the first ``(1 - threshold) * size + h`` hashes of both.
    """
    num = threshold.numerator
    den = threshold.denominator

    def extract_prefix(shingles: np.ndarray) -> tuple[int, np.ndarray]:
        size = len(shingles)
        return (
            _digest_shingles(shingles)[0],
            shingles[: size * (den - num) // den + size // _PREFILTER_DIVISOR + 1],
        )

    unshared_counts_df = (
        texts_df.select(
            _map_shingles(extract_prefix, n, "high long, shingles array<long>").alias(
                "head"
            )
        )
        .select("head.high", F.explode("head.shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("high").alias("high"), F.max("high").alias("other"))
        .filter("high = other")
        .groupBy("high")
        .agg(F.count("*").alias("unshared"))
    )
    prefix_length = (
        f"least(size, size * {den - num} div {den} + size div {_PREFILTER_DIVISOR} + 1)"
    )
    min_match_size = f"size * {num} div {den}"
    return (
        sets_df.join(unshared_counts_df, "high", "left")
        .filter(
            f"{prefix_length} - nvl(unshared, 0) > {min_match_size} div {_PREFILTER_DIVISOR}"
        )
        .drop("unshared")
    )


def _order_tokens_by_frequency(
    texts_df: DataFrame, sets_df: DataFrame, n: int, threshold: Fraction
) -> DataFrame:
    """Return each set's shared ``tokens``, rarest first, and its prefix length ``n_prefix``.

    Any similar set must share one of the first ``n_prefix`` tokens. A token is an n-gram hash with
    its log2 frequency bucket in the high bits.
    """
    full_set = _map_shingles(
        lambda s: (_digest_shingles(s)[0], s), n, "high long, shingles array<long>"
    )
    representatives_df = broadcast_if_small(
        sets_df.selectExpr("set_id as doc_id", "high")
    )
    postings_df = checkpoint(
        texts_df.join(representatives_df, "doc_id")
        .distinct()
        .select("doc_id", "high", full_set.alias("whole"))
        .filter("whole.high = high")
        .selectExpr("doc_id as set_id", "whole.shingles")
    ).select("set_id", F.explode("shingles").alias("shingle"))
    shared_shingles_df = postings_df.groupBy("shingle").count().filter("count > 1")
    token_expr = (
        "shiftleft(floor(log2(count)) - 32, 58) | shiftrightunsigned(shingle, 6)"
    )
    max_unmatched = f"size * {threshold.denominator - threshold.numerator} div {threshold.denominator}"
    return (
        join_groups(postings_df, shared_shingles_df.hint("shuffle_hash"), ["shingle"])
        .groupBy("set_id")
        .agg(F.expr(f"sort_array(collect_list({token_expr})) as tokens"))
        .join(sets_df.select("set_id", "size", "copies"), "set_id")
        .withColumn(
            "n_prefix", F.expr(f"int({max_unmatched} + 1 - (size - size(tokens)))")
        )
        .filter("n_prefix > 0")
    )


def _assign_anchors(token_sets_df: DataFrame) -> DataFrame:
    """Assign each set to its primary anchor (``resident``) and any anchors it is replicated to.

    When two sets share a prefix token, the one with the less frequent anchor is replicated to the
    other's. Each pair is therefore compared exactly once, and most sets in a large near-duplicate
    cluster need no replication.
    """
    prefixes_df = token_sets_df.selectExpr(
        "set_id", "explode(slice(tokens, 1, n_prefix)) as token"
    )
    shared_tokens_df = prefixes_df.groupBy("token").count().filter("count > 1")
    primary_anchors_df = checkpoint(
        join_groups(prefixes_df, shared_tokens_df, ["token"])
        .groupBy("set_id")
        .agg(
            F.max(F.struct("count", "token")).alias("home"),
            F.collect_list("token").alias("keys"),
        )
    )
    postings_df = primary_anchors_df.selectExpr(
        "set_id", "home", "explode(keys) as token"
    )
    token_anchors_df = postings_df.selectExpr("token", "home as host").distinct()
    replicas_df = join_groups(postings_df, token_anchors_df, ["token"]).filter(
        "host > home"
    )
    return primary_anchors_df.selectExpr(
        "set_id", "home.token as anchor", "true as resident"
    ).union(replicas_df.selectExpr("set_id", "host.token", "false").distinct())


def _assign_tiles(token_sets_df: DataFrame, block_tokens: int) -> DataFrame:
    """Return one row per set for each tile, or block pair (``stored``, ``probing``), it is in.

    Primary sets fill an anchor's first blocks and replicas fill the rest. Replicas are never
    compared with each other.
    """
    weights_df = token_sets_df.selectExpr(
        "set_id", f"size(tokens) + {_SET_WEIGHT} as weight"
    )
    set_anchors_df = checkpoint(
        _assign_anchors(token_sets_df).join(weights_df, "set_id")
    )
    block_counts_df = (
        set_anchors_df.groupBy("anchor")
        .agg(
            F.expr(f"ceil(sum(if(resident, weight, 0)) / {block_tokens}) as n_home"),
            F.expr(f"ceil(sum(if(resident, 0, weight)) / {block_tokens}) as n_away"),
            F.count("*").alias("n_sets"),
        )
        .filter("n_sets > 1")
    )
    block_expr = "if(resident, pmod(xxhash64(set_id), n_home), n_home + pmod(xxhash64(set_id), n_away))"
    set_blocks_df = join_groups(set_anchors_df, block_counts_df, ["anchor"]).selectExpr(
        "set_id",
        "anchor",
        f"{block_expr} as block",
        "n_home + if(resident, n_away, 0) as n_partners",
    )
    return (
        set_blocks_df.join(token_sets_df.drop("n_prefix"), "set_id")
        .withColumn("partner", F.expr("explode(sequence(0, n_partners - 1))"))
        .selectExpr(
            "*",
            "least(block, partner) as stored",
            "greatest(block, partner) as probing",
        )
        .drop("partner", "n_partners")
    )


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each matched set's linked document count and smallest connected set id in the tile."""
    tile = tile.sort_by("set_id")
    ids, sizes, doc_counts = (
        tile[name].to_numpy() for name in ("set_id", "size", "copies")
    )
    tokens = [row.values.to_numpy() for row in tile["tokens"]]
    blocks = tile["block"].to_numpy()
    build_rows, probe_rows = (
        np.flatnonzero(blocks == tile[s][0].as_py()) for s in ("stored", "probing")
    )
    is_same_block = tile["stored"][0] == tile["probing"][0]

    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    sides = [
        ([tokens[i] for i in side], sizes[side]) for side in (build_rows, probe_rows)
    ]
    for build_idx, matches in find_similar_sets(*sides[0], *sides[1], threshold):
        build_row = build_rows[build_idx]
        matched_rows = probe_rows[matches]
        if is_same_block:
            matched_rows = matched_rows[matched_rows > build_row]
        link_counts[build_row] += doc_counts[matched_rows].sum()
        link_counts[matched_rows] += doc_counts[build_row]
        if (roots[matched_rows] != roots[build_row]).any():
            roots_to_merge = np.append(roots[matched_rows], roots[build_row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    has_links = link_counts > 0
    return pa.table(
        {
            "set_id": ids[has_links],
            "root": ids[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def find_jaccard_components(
    docs_df: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_tokens: int = 400_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct
    word n-grams; a text under ``n`` words forms one shingle. Two documents are linked if the
    Jaccard similarity of their sets is at least ``threshold`` (inclusive). ``component_id`` is the
    smallest id in the connected component, and ``n_links`` counts other directly linked documents.

    Null or blank texts have no links. Rows with a null id are dropped, and rows sharing an id are
    treated as one document, using their largest set. Other columns are ignored, and empty input
    returns no rows. ``block_tokens`` bounds per-task memory and does not affect the result.
    """
    ratio = Fraction(threshold).limit_denominator(10**6)
    if not 0 < ratio <= 1 or n < 1:
        raise ValueError("The threshold must be in (0, 1], and n at least 1.")
    texts_df = docs_df.select(
        named(id_col).cast("bigint").alias("doc_id"),
        to_utf8_bytes(text_col).alias("text"),
    ).filter("doc_id is not null")
    digests_df = checkpoint(_compute_document_digests(texts_df, n))
    sets_df = (
        digests_df.filter("size > 0")
        .groupBy("high", "low", "size")
        .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"))
    )
    candidates_df = checkpoint(_prefilter_sets(texts_df, sets_df, n, ratio))
    token_sets_df = checkpoint(
        _order_tokens_by_frequency(texts_df, candidates_df, n, ratio)
    )
    links_df = checkpoint(
        _assign_tiles(token_sets_df, block_tokens)
        .groupBy("anchor", "stored", "probing")
        .applyInArrow(
            lambda tile: _link_tile(tile, ratio), "set_id long, root long, links long"
        )
    )
    roots_df = find_connected_components(
        links_df.selectExpr("set_id as a", "root as b")
    )
    set_components_df = sets_df.join(
        roots_df.withColumnRenamed("node", "set_id"), "set_id", "left"
    ).join(
        links_df.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
    )
    return join_groups(
        digests_df, set_components_df, ["high", "low", "size"], "left"
    ).selectExpr(
        "doc_id",
        "size as n_shingles",
        "coalesce(root, set_id, doc_id) as component_id",
        "nvl(links, 0) + nvl(copies - 1, 0) as n_links",
    )


def drop_near_duplicates(
    docs_df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Drop near-duplicates, keeping rows with each component's smallest id or with a null id.

    ``options`` are passed to ``find_jaccard_components``.
    """
    components_df = find_jaccard_components(
        docs_df, id_col=id_col, text_col=text_col, **options
    )
    duplicate_ids_df = checkpoint(
        components_df.filter("component_id != doc_id").select("doc_id")
    )
    packed_df = pack_row(docs_df, doc_id=named(id_col))
    return unpack_row(
        packed_df.join(broadcast_if_small(duplicate_ids_df), "doc_id", "anti")
    )
