"""Document scoring with a log-bilinear language model trained on the same corpus.

The network (``log_bilinear``) has a fixed number of symbols, while the vocabulary grows with the
corpus and remains a distributed table. The most frequent words each get a dedicated symbol. Other
words are hashed by suffix into shared symbols and split a symbol's probability in proportion to
their counts, with Good-Turing mass reserved for unseen words. The model is therefore a proper
probability distribution over any text.

Texts are dictionary-encoded in chunks of several megabytes, and only the dictionaries are shuffled
for word counts and lookups: each word takes one row per chunk, regardless of its frequency.
Training uses local SGD. Each replica trains on its own bounded subset of the documents, and Spark
averages the replicas with a tree aggregation.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.columns import named, to_utf8_bytes
from lanewise.llm.log_bilinear import N_SYMBOLS, LogBilinear, build_contexts
from lanewise.llm.tasks import (
    SLICE_BYTES,
    make_sliced_udf,
    rebatch,
    release_memory,
    iter_slices,
    small_batches,
)
from lanewise.operators.grouping import rank_top_k
from lanewise.operators.joins import join_groups
from lanewise.sources.workspace import checkpoint, working_tables

_END = ""  # End-of-text token. Words are never empty, so it cannot collide with one.
_OWN_SYMBOLS = 3 * N_SYMBOLS // 4
_SHARED_SYMBOL = (
    f"{_OWN_SYMBOLS} + pmod(hash(right(word, 2)), {N_SYMBOLS - _OWN_SYMBOLS})"
)
_CHUNK_BYTES = 12 * SLICE_BYTES
_FAN_IN = 64
_CHUNK = """chunk long, doc_ids array<long>, training array<boolean>, lengths array<long>,
    codes binary, words array<string>, counts array<int>"""
_CODED = """doc_id long, repeat long, training boolean, n_tokens long, n_known long,
    base_score double, sharing_score double, symbols binary"""


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training schedule.

    Training makes a single pass over the tokens, split into ``stages`` rounds that each end by
    averaging the replicas. Each replica trains on about ``replica_tokens`` tokens, so the number of
    replicas scales with the data and training is independent of cluster size.
    """

    context: int = 3
    dimensions: int = 15
    learning_rate: float = 0.2
    stages: int = 3
    replica_tokens: int = 2_000_000


def _tokens(texts: pa.Array) -> pa.Array:
    decoded = pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(decoded))
    terminated = pc.if_else(
        pc.equal(trimmed, ""), _END, pc.binary_join_element_wise(trimmed, _END, " ")
    )
    return pc.ascii_split_whitespace(terminated)


def _dictionary_encode_tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened, dictionary-encoded tokens and the token count of each text."""
    tokens = pa.chunked_array(map(_tokens, iter_slices(texts)))
    lengths = pc.list_value_length(tokens).to_numpy().astype(np.int64)
    return pc.list_flatten(tokens).dictionary_encode().combine_chunks(), lengths


def _to_single_list_array(values) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _tokenize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in rebatch(batches, _CHUNK_BYTES):
        release_memory()
        tokens, lengths = _dictionary_encode_tokens(docs["text"])
        codes = tokens.indices.to_numpy()
        training_mask = np.repeat(
            docs["training"].to_numpy(zero_copy_only=False), lengths
        )
        counts = np.bincount(codes[training_mask], minlength=len(tokens.dictionary))
        # Byte-shuffle the codes to improve compression, since their high bytes are mostly zero.
        byte_planes = codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
        yield pa.record_batch(
            {
                "chunk": [uuid.uuid4().int % (2**63 - 25)],
                "doc_ids": _to_single_list_array(docs["doc_id"]),
                "training": _to_single_list_array(docs["training"]),
                "lengths": _to_single_list_array(lengths),
                "codes": [pa.compress(byte_planes, "zstd", asbytes=True)],
                "words": _to_single_list_array(tokens.dictionary),
                "counts": _to_single_list_array(counts.astype(np.int32)),
            }
        )


def _build_vocabulary(counts: DataFrame) -> DataFrame:
    """Return each training ``word`` with its ``count`` and assigned ``symbol``."""
    # Use a log2 histogram of the counts to avoid ranking words too rare to reach the top k.
    histogram = sorted(
        counts.groupBy(F.floor(F.log2("count"))).count().collect(), reverse=True
    )
    cumulative = zip(histogram, accumulate(n_words for _, n_words in histogram))
    min_log2 = next(
        (bucket for (bucket, _), n_words in cumulative if n_words >= _OWN_SYMBOLS), 0
    )
    order = [F.desc("count"), F.col("word")]
    top_words = rank_top_k(
        counts.where(F.log2("count") >= min_log2), order, _OWN_SYMBOLS
    )
    return counts.join(F.broadcast(top_words.drop("count")), "word", "left").selectExpr(
        "word", "count", f"nvl(rank - 1, {_SHARED_SYMBOL}) as symbol"
    )


@dataclass(frozen=True)
class _VocabularyStats:
    """Training token count, vocabulary size, and each symbol's total and unseen-word mass."""

    n_tokens: int
    n_words: int
    masses: np.ndarray
    unseen: np.ndarray


def _compute_vocabulary_stats(vocabulary: DataFrame) -> _VocabularyStats:
    symbol_stats = np.zeros((N_SYMBOLS, 3), np.int64)
    per_symbol = vocabulary.groupBy("symbol").agg(
        F.sum("count"), F.count("*"), F.count_if(F.col("count") == 1)
    )
    for symbol, *values in per_symbol.collect():
        symbol_stats[symbol] = values
    n_tokens, n_words, n_singletons = symbol_stats.T
    is_shared = np.arange(N_SYMBOLS) >= _OWN_SYMBOLS
    unseen = is_shared * (n_singletons + 1 / is_shared.sum())
    return _VocabularyStats(
        int(n_tokens.sum()), int(n_words.sum()), n_tokens + unseen, unseen
    )


def _join_vocabulary(chunks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add each chunk's dictionary indices (``places``) and their packed counts and symbols."""
    entries = chunks.selectExpr("chunk", "posexplode(words) as (place, word)")
    packed = f"nvl(count, 0) * {N_SYMBOLS} + nvl(symbol, {_SHARED_SYMBOL})"
    chunk_lookups = (
        join_groups(entries, vocabulary.hint("shuffle_hash"), ["word"], "left")
        .groupBy("chunk")
        .agg(
            F.collect_list("place").alias("places"),
            F.expr(f"collect_list({packed}) as entries"),
        )
    )
    return chunks.drop("words", "counts").join(chunk_lookups.hint("merge"), "chunk")


def _encode_batches(
    batches: Iterator[pa.RecordBatch], stats: _VocabularyStats
) -> Iterator[pa.RecordBatch]:
    """Encode each document as symbols and compute its count-based statistics and scores."""
    for chunk in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        release_memory()
        lengths = chunk["lengths"].flatten().to_numpy()
        starts = np.cumsum(lengths) - lengths
        byte_planes = pa.decompress(
            chunk["codes"][0].as_buffer(), 4 * int(lengths.sum()), "zstd"
        )
        codes = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view("<i4")
            .ravel()
        )
        indices, entries = (
            chunk[name].flatten().to_numpy() for name in ("places", "entries")
        )
        count, symbol = np.divmod(entries[indices.argsort()], N_SYMBOLS)
        word_mass = np.where(count > 0, count, stats.unseen[symbol])
        per_word = {
            "n_known": (count > 0).astype(np.int64),
            "base_score": np.log10((count + 1) / (stats.n_tokens + stats.n_words + 1)),
            "sharing_score": np.log10(word_mass / stats.masses[symbol]),
        }
        symbols = symbol.astype("<u2").take(codes)
        ids = chunk["doc_ids"].flatten().to_pandas(integer_object_nulls=True)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_ids"].flatten(),
                "repeat": ids.groupby(ids, dropna=False).cumcount().to_numpy(),
                "training": chunk["training"].flatten(),
                "n_tokens": lengths,
                **{
                    name: np.add.reduceat(v.take(codes), starts)
                    for name, v in per_word.items()
                },
                "symbols": [doc.tobytes() for doc in np.split(symbols, starts[1:])],
            }
        )


def _encode_documents(
    texts: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, _VocabularyStats]:
    """Build the training vocabulary and materialize every document as a symbol sequence."""
    with working_tables(texts.sparkSession) as materialize_temp:
        chunks = materialize_temp(texts.mapInArrow(_tokenize_chunks, _CHUNK))
        counts = checkpoint(
            chunks.selectExpr("inline(arrays_zip(words, counts)) as (word, count)")
            .where("count > 0")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        vocabulary = _build_vocabulary(counts)
        stats = _compute_vocabulary_stats(vocabulary)
        coded = _join_vocabulary(chunks, vocabulary).mapInArrow(
            lambda batches: _encode_batches(batches, stats), _CODED
        )
        return materialize(coded), stats


def _build_examples(
    documents: list[bytes], context: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated symbols, their contexts and each document's start offset."""
    symbols = np.frombuffer(b"".join(documents), "<u2")
    lengths = np.array([len(document) // 2 for document in documents])
    return (
        symbols,
        build_contexts(symbols, lengths, context),
        np.cumsum(lengths) - lengths,
    )


def _serialize_replica(
    replica_id: int, weight: int, parameters: np.ndarray
) -> pa.Table:
    packed = parameters.astype("<f4").tobytes()
    return pa.table(
        {"replica": [replica_id // _FAN_IN], "weight": [weight], "parameters": [packed]}
    )


def _average_replicas(replicas: pa.Table) -> pa.Table:
    replicas = replicas.sort_by("parameters")
    vectors = [
        np.frombuffer(packed, "<f4") for packed in replicas["parameters"].to_pylist()
    ]
    weights = replicas["weight"].to_numpy()
    mean = sum(
        vector * weight for vector, weight in zip(vectors, weights / weights.sum())
    )
    return _serialize_replica(replicas["replica"][0].as_py(), weights.sum(), mean)


def _train_parameters(
    coded: DataFrame, stats: _VocabularyStats, plan: TrainingConfig
) -> np.ndarray:
    make_model = partial(LogBilinear, stats.masses, plan.context, plan.dimensions)
    n_replicas = math.ceil(stats.n_tokens / plan.stages / plan.replica_tokens) or 1
    # Include the occurrence number in the hash to spread rows with duplicate ids across replicas.
    training_docs = coded.where("training").select(
        "symbols",
        F.pmod(F.hash("doc_id", "repeat"), F.lit(plan.stages)).alias("stage"),
        F.pmod(F.xxhash64("doc_id", "repeat"), F.lit(n_replicas))
        .cast("int")
        .alias("replica"),
    )
    schema = "replica long, weight long, parameters binary"

    def run_stage(initial_parameters: np.ndarray, stage: int) -> np.ndarray:
        def train(documents: pa.Table) -> pa.Table:
            replica_id = documents["replica"][0].as_py()
            model = make_model(initial_parameters)
            symbols, contexts, _ = _build_examples(
                sorted(documents["symbols"].to_pylist()), plan.context
            )
            learning_rate = plan.learning_rate / (1 + stage)
            model.train(
                symbols, contexts, learning_rate, seed=replica_id * plan.stages + stage
            )
            return _serialize_replica(replica_id, len(symbols), model.parameters)

        stage_docs = training_docs.where(F.col("stage") == stage).drop("stage")
        # Use one task per replica: hash partitioning would overload some and leave others idle.
        stage_docs = stage_docs.repartitionById(n_replicas, "replica")
        replicas = stage_docs.groupBy("replica").applyInArrow(train, schema)
        n_remaining = n_replicas
        while n_remaining > 1:
            replicas = replicas.groupBy("replica").applyInArrow(
                _average_replicas, schema
            )
            n_remaining = math.ceil(n_remaining / _FAN_IN)
        result = replicas.collect()
        return (
            np.frombuffer(result[0].parameters, "<f4") if result else initial_parameters
        )

    parameters = make_model().parameters
    for stage in range(plan.stages):
        parameters = run_stage(parameters, stage)
    return parameters


def score_documents(
    docs: DataFrame,
    training: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    plan: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the rows where ``training`` is true (all rows by default) and score every row.

    Text is tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token.
    Null or empty text has only the end token. The output columns are:

    - ``doc_id``, ``held_out``: the document id and whether the row was excluded from training.
    - ``n_tokens``, ``n_known``: the total and in-vocabulary token counts.
    - ``train_tokens``: the total number of training tokens.
    - ``base_score``: the log10 probability under a unigram baseline with add-one smoothing.
    - ``score``: the log10 probability under the model.

    Duplicate rows are each counted and scored, rows with a null id are kept, and other columns are
    ignored. Words with equal counts are ranked lexicographically. Without training rows, all tokens
    are out of vocabulary. Empty input returns an empty DataFrame.
    """
    texts = docs.select(
        named(id_col).cast("bigint").alias("doc_id"),
        (F.lit(True) if training is None else F.coalesce(training, F.lit(False))).alias(
            "training"
        ),
        to_utf8_bytes(text_col).alias("text"),
    )
    with small_batches(docs.sparkSession), working_tables(
        docs.sparkSession
    ) as materialize:
        coded, stats = _encode_documents(texts, materialize)
        parameters = _train_parameters(coded, stats, plan)

        def score_batch(documents: pa.Array) -> np.ndarray:
            model = LogBilinear(stats.masses, plan.context, plan.dimensions, parameters)
            symbols, contexts, starts = _build_examples(
                documents.to_pylist(), plan.context
            )
            log_probs = model.log_probabilities(symbols, contexts)
            return np.add.reduceat(log_probs, starts, dtype=np.float64) / math.log(10)

        score = make_sliced_udf(score_batch, "double")("symbols") + F.col(
            "sharing_score"
        )
        return checkpoint(
            coded.select(
                "doc_id",
                (~F.col("training")).alias("held_out"),
                "n_tokens",
                "n_known",
                F.lit(stats.n_tokens).cast("bigint").alias("train_tokens"),
                "base_score",
                score.alias("score"),
            )
        )
