"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams. A
Spanish-vs-Portuguese classifier is trained on those two languages only, so all of its weights go
to distinguishing them. Each classifier is fitted in its own task.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.columns import pack_row, named, unpack_row, to_utf8_bytes
from lanewise.llm.tasks import (
    make_sliced_udf,
    cache_per_worker,
    release_memory,
    iter_slices,
)
from lanewise.sources.tables import create_small_dataframe

UNDETERMINED = "und"

# ISO 639-1 codes of languages that are similar enough to be confused.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv".split(),
    "romance": "ca es fr gl it la oc pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "baltic": "lt lv".split(),
    "celtic": "br cy ga gd".split(),
    "uralic": "et fi hu".split(),
    "turkic": "az kk ky tk tr tt uz".split(),
    "semitic": "am ar he mt".split(),
    "indo-iranian": "bn fa gu hi ku mr ne pa ps ur".split(),
    "dravidian": "kn ml ta te".split(),
    "austronesian": "id jv ms su tl".split(),
}

_FEATURE_BITS = 14
_N_FEATURES = 2**_FEATURE_BITS
_LONGEST_NGRAM = 4
_MAX_CLASSIFIERS = 2048  # Caps the collected and broadcast weights at 128 MB.
_MARK, _LETTER = 1, 2


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: ``languages`` grouped by family, and one ``weights`` column per classifier.

    Classifiers are ordered with all family pairs first, followed by each family's language pairs.
    """

    languages: list[list[str]]
    weights: np.ndarray


@cache
def _build_char_category_table() -> np.ndarray:
    kinds = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(0x110000)))
    return np.array([kinds.get(category[0], 0) for category in categories], np.uint8)


def _extract_ngram_features(
    text: bytes, kinds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the full text's L2-normalised sparse n-gram vector.

    Both arrays are empty if the text contains no letters.
    """
    codepoints = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
    )
    categories = kinds.take(codepoints)
    if categories.max() < _LETTER:
        return np.empty(0, np.uint16), np.empty(0, np.float32)
    in_word = categories > 0
    normalised = np.where(in_word, codepoints, np.uint32(32))[
        in_word | np.append(True, in_word[:-1])
    ]
    counts = np.zeros(_N_FEATURES, np.int64)
    hashes = np.zeros(len(normalised) + 1, np.uint32)
    for start in range(_LONGEST_NGRAM):
        hashes = (hashes[:-1] + normalised[start:]) * np.uint32(0x9E3779B1)
        np.add.at(counts, hashes >> (32 - _FEATURE_BITS), 1)
    indices = np.flatnonzero(counts > 0)
    term_freqs = counts[indices]
    return indices.astype(np.uint16), np.sqrt(
        term_freqs / term_freqs.sum(), dtype=np.float32
    )


def _fit_svm(
    labels: np.ndarray,
    features: Sequence[tuple[np.ndarray, np.ndarray]],
    cost: float,
    epochs: int,
) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    indices, values = zip(*features)
    # Give both classes the same total weight, regardless of class imbalance.
    class_fraction = np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0))
    ridge = class_fraction / cost
    weights = np.zeros(_N_FEATURES)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(labels)):
            gradient = (
                labels[i] * (weights.take(indices[i]) @ values[i])
                - 1
                + ridge[i] * duals[i]
            )
            step = max(-duals[i], -gradient / (1 + ridge[i]))
            if step:
                duals[i] += step
                weights[indices[i]] += step * labels[i] * values[i]
    return weights.astype(np.float32)


def _fit_classifiers(examples_df: DataFrame, cost: float, epochs: int) -> DataFrame:
    """Fit one SVM per classifier id (the ``machine`` column) and return its ``weights``.

    Features are several times larger than the text, so they are extracted after the shuffle.
    """
    kinds_bc = examples_df.sparkSession.sparkContext.broadcast(
        _build_char_category_table()
    )

    def fit_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        rows = (
            row
            for batch in batches
            for chunk in iter_slices(batch)
            for row in chunk.to_pylist()
        )
        featurised = (
            (
                row["machine"],
                row["draw"],
                row["sign"],
                _extract_ngram_features(row["text"], kinds_bc.value),
            )
            for row in rows
        )
        classifier_ids, _, labels, features = zip(
            *sorted(featurised, key=lambda example: example[:3])
        )
        weights = _fit_svm(np.array(labels), features, cost, epochs)
        yield pa.record_batch(
            {"machine": pa.array(classifier_ids[:1], pa.int32()), "weights": [weights]}
        )

    return examples_df.groupBy("machine").applyInArrow(
        fit_group, "machine int, weights array<float>"
    )


def _build_classifier_pairs(
    languages: list[list[str]],
) -> list[tuple[list[str], list[str]]]:
    """Return the languages in each classifier's positive and negative class."""
    language_pairs = [
        ([a], [b]) for family in languages for a, b in combinations(family, 2)
    ]
    return [*combinations(languages, 2), *language_pairs]


def _sample_per_language(
    labelled_df: DataFrame, counts: Mapping[str, int], size: int
) -> DataFrame:
    """Sample slightly more than ``size`` distinct texts per language by hash."""
    spark = labelled_df.sparkSession
    rates_df = create_small_dataframe(
        spark,
        [(lang, 1.2 * size / n) for lang, n in counts.items()],
        "lang string, rate double",
    )
    return (
        labelled_df.join(F.broadcast(rates_df), "lang")
        .filter(F.shiftrightunsigned("draw", 1) < F.col("rate") * 2.0**63)
        .drop("rate")
        .distinct()
    )


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    examples_per_side: int = 1000,
    cost: float = 4.0,
    epochs: int = 12,
) -> LanguageModel:
    """Fit a language identification model on the labels in ``label_col``.

    Each classifier is trained on at most ``examples_per_side`` distinct full texts per class. Texts
    are sampled by hash, so duplicates and partitioning do not affect the model. Rows with a null
    label or no letters are ignored. A language missing from ``families`` forms its own family.
    Raises ``ValueError`` if the labels would require more than 2,048 classifiers.
    """
    text = to_utf8_bytes(text_col)
    labelled_df = docs.select(
        named(label_col).cast("string").alias("lang"),
        text.alias("text"),
        F.xxhash64(text).alias("draw"),
    ).filter(F.col("lang").isNotNull() & F.col("text").cast("string").rlike(r"\p{L}"))
    counts_df = labelled_df.groupBy("lang").agg(F.approx_count_distinct("draw"))
    counts = dict(counts_df.limit(_MAX_CLASSIFIERS).collect())

    family_by_lang = {
        code: family for family, codes in families.items() for code in codes
    }
    langs_by_family = defaultdict(list)
    for lang in sorted(counts):
        langs_by_family[family_by_lang.get(lang, (lang,))].append(lang)
    languages = list(langs_by_family.values())
    if (
        sum(n * (n - 1) // 2 for n in map(len, [languages, *languages]))
        > _MAX_CLASSIFIERS
    ):
        raise ValueError("Too many unrelated languages: group them with `families`.")

    class_pairs = _build_classifier_pairs(languages)
    assignments = [
        (classifier_id, sign, lang)
        for classifier_id, pair in enumerate(class_pairs)
        for sign, class_langs in zip((1, -1), pair)
        for lang in class_langs
    ]
    assignments_df = create_small_dataframe(
        docs.sparkSession, assignments, "machine int, sign int, lang string"
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("machine", "sign").orderBy(F.xxhash64("draw"), "lang")
    )
    examples_df = (
        _sample_per_language(labelled_df, counts, examples_per_side)
        .join(F.broadcast(assignments_df), "lang")
        .withColumn("place", sample_rank)
        .filter(F.col("place") <= examples_per_side)
    )
    classifiers = _fit_classifiers(examples_df, cost, epochs).toArrow()
    weights = np.zeros((_N_FEATURES, len(class_pairs)), np.float32)
    for classifier_id, coefs in zip(
        classifiers["machine"].to_pylist(), classifiers["weights"]
    ):
        weights[:, classifier_id] = coefs.values.to_numpy()
    return LanguageModel(languages, weights)


class _OneVsOneVoter:
    """One-vs-one voting among ``n`` classes."""

    def __init__(self, n: int, weights: np.ndarray) -> None:
        self._n = n
        self._pairs = list(combinations(range(n), 2))
        self._weights = np.ascontiguousarray(weights)

    def winner(self, indices: np.ndarray, values: np.ndarray) -> tuple[int, float]:
        """Return the class with the most votes and its lowest pairwise probability."""
        votes = [0] * self._n
        min_margins = [1.0] * self._n
        margins = values @ self._weights.take(indices, axis=0)
        for (a, b), margin in zip(self._pairs, margins.tolist()):
            votes[a if margin >= 0 else b] += 1
            min_margins[a], min_margins[b] = min(min_margins[a], margin), min(
                min_margins[b], -margin
            )
        best = max(range(self._n), key=lambda i: (votes[i], min_margins[i]))
        # Under the squared hinge loss, a margin in [-1, 1] estimates 2p - 1.
        return best, max(0.0, (1 + min_margins[best]) / 2)


class _LanguageIdentifier:
    def __init__(
        self, languages: list[list[str]], weights: np.ndarray, kinds: np.ndarray
    ) -> None:
        class_counts = [len(languages), *map(len, languages)]
        voter_weights = np.split(
            weights, np.cumsum([n * (n - 1) // 2 for n in class_counts])[:-1], axis=1
        )
        self._between, *self._within = map(_OneVsOneVoter, class_counts, voter_weights)
        self._languages, self._kinds = languages, kinds

    def identify(self, text: bytes) -> tuple[str, float]:
        indices, values = _extract_ngram_features(text, self._kinds)
        if not len(indices) or not self._languages:
            return UNDETERMINED, 0.0
        family_idx, family_prob = self._between.winner(indices, values)
        lang_idx, lang_prob = self._within[family_idx].winner(indices, values)
        return self._languages[family_idx][lang_idx], family_prob * lang_prob


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based on each row's full text.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken by the larger minimum margin, then by label order. Identical texts
    get identical results. Existing columns with the same names are overwritten. No shuffle is
    required.
    """
    get_identifier = cache_per_worker(
        docs.sparkSession,
        _LanguageIdentifier,
        model.languages,
        model.weights,
        _build_char_category_table(),
    )
    identify_udf = make_sliced_udf(
        lambda texts: list(map(get_identifier().identify, texts.to_pylist())),
        "lang_pred string, score double",
    )
    predictions_df = pack_row(docs, found=identify_udf(to_utf8_bytes(text_col))).select(
        "row", "found.*"
    )
    return unpack_row(predictions_df, "lang_pred", "score")
