"""I-Match fingerprints with lexicon randomisation (Chowdhury et al., 2002; Kolcz et al., 2004).

The lexicon contains terms whose inverse document frequency (IDF) falls within a range, excluding
both stop words and misspellings. A signature is the hash of a document's sorted distinct lexicon
terms. Since changing one term changes the hash, additional signatures are computed over random
subsets of the lexicon, so an edit only affects subsets containing that term. The subsets shrink at
each step so that some signatures still match for long documents, which have more edits. The
smallest subsets contain only one or two of a document's terms. Their signatures are too weak to
identify a near-duplicate, but the number of matches indicates how much two documents overlap.

A large cluster of near-duplicates makes its own terms as frequent as stop words. The two are
distinguished using the rest of the corpus, where only stop words remain frequent.
"""

import math
import string
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.columns import pack_row, named, unpack_row, to_utf8_bytes
from lanewise.llm.tasks import SLICE_BYTES, make_sliced_udf, iter_slices
from lanewise.operators.joins import join_groups
from lanewise.sources.workspace import checkpoint

# Fraction of the lexicon used by each signature: all of it, then subsets that halve at each step.
SUBSETS_PER_STEP = 4
SUBSET_FRACTIONS = (
    1.0,
    *(2 / 3 / 2**step for step in range(12) for _ in range(SUBSETS_PER_STEP)),
)

_STRONG_DIGITS, _WEAK_DIGITS = 16, 6
_MIN_STRONG_COVERAGE = 0.01
# Texts above this fraction of frequent terms may be the near-duplicates that made them frequent.
_MAX_FREQUENT_COVERAGE = 2 / 3
_SEPARATORS = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def _hash_terms(text: bytes) -> np.ndarray:
    """Return sorted hashes of distinct lowercased words, also splitting on ASCII punctuation."""
    words = set(
        text.decode(errors="replace").lower().encode().translate(_SEPARATORS).split()
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.sort(hashes.view(np.int64))


def _intersect_terms(terms: np.ndarray, lookup_terms: np.ndarray) -> np.ndarray:
    """Return the ``terms`` found in ``lookup_terms``, which must be sorted in ascending order."""
    nearest = (
        lookup_terms.take(lookup_terms.searchsorted(terms), mode="clip")
        if len(lookup_terms)
        else ~terms
    )
    return terms[nearest == terms]


def _broadcast_terms(terms_df: DataFrame) -> Broadcast:
    sorted_terms = np.sort(terms_df.select("term").toArrow()["term"].to_numpy())
    return terms_df.sparkSession.sparkContext.broadcast(sorted_terms)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_slices(batch["text"], 16 * SLICE_BYTES):
            term_hashes = np.concatenate(
                [_hash_terms(text) for text in texts.to_pylist()]
            )
            terms, counts = np.unique(term_hashes, return_counts=True)
            yield pa.record_batch({"term": terms, "n_documents": counts})


def _find_stop_words(
    texts_df: DataFrame, frequent_df: DataFrame, min_idf: float
) -> DataFrame:
    """Return the frequent terms that remain frequent after excluding texts dominated by them.

    The number of frequent terms is at most ``exp(min_idf)`` times the mean term count per text.
    """
    frequent_bc = _broadcast_terms(frequent_df)

    def recount_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_terms = frequent_bc.value
        counts = np.zeros(len(frequent_terms), np.int64)
        n_texts = 0
        for texts in (
            texts for batch in batches for texts in iter_slices(batch["text"])
        ):
            for terms in map(_hash_terms, texts.to_pylist()):
                matched_terms = _intersect_terms(terms, frequent_terms)
                if len(matched_terms) <= _MAX_FREQUENT_COVERAGE * len(terms):
                    counts[frequent_terms.searchsorted(matched_terms)] += 1
                    n_texts += 1
        yield pa.record_batch(
            {"term": frequent_terms, "df": counts, "n": np.full_like(counts, n_texts)}
        )

    return (
        texts_df.mapInArrow(recount_terms, "term long, df long, n long")
        .groupBy("term")
        .agg(F.log(F.try_divide(F.sum("n"), F.sum("df"))).alias("idf"))
        .filter(F.col("idf") < min_idf)
        .select("term")
    )


def build_lexicon(
    docs_df: DataFrame,
    min_idf: float = math.log(10),
    max_idf: float = math.log(10_000),
    text_col: str = "text",
) -> DataFrame:
    """Return each hashed ``term`` with its ``idf``, ``ln(N / df)``, in ``[min_idf, max_idf]``.

    Every row counts as a document, including duplicate, null and empty ones. Terms that occur in
    only one document are excluded, as they cannot match anything.

    Terms below ``min_idf`` are recounted without the texts in which they make up over two thirds
    of the terms, and are dropped only if they are still too frequent. This retains the terms of a
    near-duplicate cluster regardless of its share of the corpus.
    """
    texts_df = docs_df.select(to_utf8_bytes(text_col).alias("text"))
    candidates_df = checkpoint(
        texts_df.mapInArrow(_count_terms, "term long, n_documents long")
        .groupBy("term")
        .agg(F.sum("n_documents").alias("df"))
        .filter("df > 1")
        .select("term", F.log(F.lit(docs_df.count()) / F.col("df")).alias("idf"))
        .filter(F.col("idf") <= max_idf)
    )
    frequent_df = candidates_df.filter(F.col("idf") < min_idf)
    if frequent_df.isEmpty():
        return candidates_df
    stop_words_df = checkpoint(_find_stop_words(texts_df, frequent_df, min_idf))
    return candidates_df.join(F.broadcast(stop_words_df), "term", "anti")


class _Fingerprinter:
    def __init__(
        self, subset_fractions: tuple[float, ...], min_terms: int, seed: int
    ) -> None:
        seed_hashes = (
            xxhash.xxh3_64_intdigest(f"{seed}/{i}".encode())
            for i in range(len(subset_fractions))
        )
        self._multipliers = np.array([h | 1 for h in seed_hashes], np.uint64)[:, None]
        self._limits = np.array(
            [int(fraction * 2**64) - 1 for fraction in subset_fractions], np.uint64
        )[:, None]
        self._min_terms = min_terms

    def sign(self, lexicon_terms: np.ndarray, all_terms_digest: str) -> str:
        in_subset = lexicon_terms.view(np.uint64) * self._multipliers <= self._limits
        subset_bytes = np.broadcast_to(lexicon_terms, in_subset.shape)[
            in_subset
        ].tobytes()
        min_strong_terms = max(
            self._min_terms, _MIN_STRONG_COVERAGE * len(lexicon_terms)
        )
        signatures, end = [""] * len(in_subset), 0
        for i, size in enumerate(in_subset.sum(axis=1).tolist()):
            if size:
                start = end
                end = end + size * lexicon_terms.itemsize
                digest = xxhash.xxh3_64_hexdigest(subset_bytes[start:end], i)
                signatures[i] = (
                    digest if size >= min_strong_terms else digest[:_WEAK_DIGITS]
                )
        if len(lexicon_terms) < self._min_terms:
            signatures[0] = all_terms_digest
        return "-".join(signatures)


def _make_broadcast_fingerprint_udf(
    lexicon_df: DataFrame, fingerprinter: _Fingerprinter
):
    """Broadcast the lexicon and return a UDF mapping an array of texts to their fingerprints."""
    lexicon_bc = _broadcast_terms(lexicon_df)

    def fingerprint_text(text: bytes) -> str:
        terms = _hash_terms(text)
        return fingerprinter.sign(
            _intersect_terms(terms, lexicon_bc.value), xxhash.xxh3_64_hexdigest(terms)
        )

    def fingerprint_slice(rows: pa.Array) -> list[list[str]]:
        fingerprint_cached = cache(fingerprint_text)
        return [[*map(fingerprint_cached, row)] for row in rows.to_pylist()]

    return make_sliced_udf(fingerprint_slice, "array<string>")


def _add_fingerprint_by_join(
    df: DataFrame,
    text: Column,
    output_col: str,
    lexicon_df: DataFrame,
    fingerprinter: _Fingerprinter,
):
    """Add a fingerprint column by shuffle-joining each distinct text's terms with the lexicon."""
    hash_terms_udf = make_sliced_udf(
        lambda texts: [
            (t, xxhash.xxh3_64_hexdigest(t))
            for t in map(_hash_terms, texts.to_pylist())
        ],
        "terms array<long>, digest string",
    )
    fingerprint_udf = make_sliced_udf(
        lambda rows: [
            fingerprinter.sign(row["kept"].values.to_numpy(), row["digest"].as_py())
            for row in rows
        ],
        "string",
    )
    keyed_df = df.withColumn("key", F.md5(text))
    fingerprints_df = (
        keyed_df.select("key", text.alias("text"))
        .distinct()
        .select("key", hash_terms_udf("text").alias("split"))
        .select("key", "split.digest", F.explode_outer("split.terms").alias("term"))
        .transform(join_groups, lexicon_df, ["term"], "left")
        .groupBy("key", "digest")
        .agg(F.expr("sort_array(collect_list(if(idf is null, null, term))) as kept"))
        .select("key", fingerprint_udf(F.struct("kept", "digest")).alias(output_col))
    )
    return join_groups(keyed_df, fingerprints_df, ["key"]).drop("key")


def add_fingerprints(
    docs_df: DataFrame,
    lexicon_df: DataFrame,
    columns: dict[str, str] | None = None,
    subset_fractions: tuple[float, ...] = SUBSET_FRACTIONS,
    min_terms: int = 3,
    seed: int = 0,
    broadcast_terms: int = 8_000_000,
) -> DataFrame:
    """Add a ``fingerprint`` of each row's full ``text``, as hyphen-separated signatures.

    ``columns`` overrides these names by mapping output columns to source text columns. Output
    columns replace existing ones of the same name. Fingerprints are deterministic and ignore case,
    punctuation, word order and repeated words.

    A signature over fewer than ``min_terms`` terms, or under 1% of the text's lexicon terms, may
    match by chance. Such weak signatures have 6 hex digits instead of 16. A signature over no
    terms is empty. If a text has too few lexicon terms even for the first signature, that one falls
    back to hashing all its terms. Null text is treated as empty, and empty input returns no rows.

    Lexicons of up to ``broadcast_terms`` terms are broadcast and larger ones are joined. Both
    strategies produce the same result.
    """
    columns, fingerprinter = columns or {"fingerprint": "text"}, _Fingerprinter(
        subset_fractions, min_terms, seed
    )
    packed_df = pack_row(
        docs_df, **{name: to_utf8_bytes(source) for name, source in columns.items()}
    )
    if lexicon_df.count() <= broadcast_terms:
        # Use one UDF call for all columns, since each call would need its own Python worker.
        fingerprints = _make_broadcast_fingerprint_udf(lexicon_df, fingerprinter)(
            F.array(*map(named, columns))
        )
        output_cols = (F.col("signed")[i].alias(name) for i, name in enumerate(columns))
        packed_df = packed_df.select("row", fingerprints.alias("signed")).select(
            "row", *output_cols
        )
    else:
        for name in columns:
            packed_df = _add_fingerprint_by_join(
                packed_df, named(name), "signed", lexicon_df, fingerprinter
            )
            packed_df = packed_df.withColumn(name, F.col("signed")).drop("signed")
    return unpack_row(packed_df, *columns)


def likeness(one: Column, other: Column) -> Column:
    """Return the match rate, from 0 to 1, over signatures that are strong in either fingerprint.

    Under I-Match, a score above 0 indicates near-duplicates. Returns null if either input is null.
    """

    def match_strong_signatures(a: Column, b: Column) -> Column:
        return F.when(F.greatest(F.length(a), F.length(b)) == _STRONG_DIGITS, a == b)

    matches = F.array_compact(
        F.zip_with(F.split(one, "-"), F.split(other, "-"), match_strong_signatures)
    )
    return F.try_divide(
        F.array_size(F.array_remove(matches, False)), F.array_size(matches)
    )


def resemblance(
    one: Column, other: Column, subsets_per_step: int = SUBSETS_PER_STEP
) -> Column:
    """Roughly estimate the Jaccard similarity ``J`` of two texts' lexicon terms, from 0 to 1.

    Unlike ``likeness``, this measures partial overlap. A subset containing ``k`` terms from either
    text matches with probability ``J ** k``. Summed over halving subset fractions, this gives
    ``-log2(1 - J)`` matches per subset in a step, regardless of text length. Returns 1 for
    identical fingerprints and null if either is null.
    """
    matches = F.zip_with(
        F.split(one, "-"), F.split(other, "-"), lambda a, b: (a == b) & (a != "")
    )
    matched_steps = F.array_size(F.array_remove(matches, False)) / subsets_per_step
    return F.when(one == other, 1.0).otherwise(1 - F.pow(0.5, matched_steps))
