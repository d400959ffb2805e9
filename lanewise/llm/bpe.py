"""Byte-level byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

Text is pre-tokenized into pieces, and each piece's bytes form a doubly linked list of symbols. A
priority queue orders candidate merges by rank. Entries invalidated by a merge are deleted lazily,
when popped, so a piece of ``n`` bytes costs ``O(n log n)``. Neither encoding nor decoding requires
a shuffle, and the fixed-size vocabulary is broadcast.
"""

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lanewise.llm.columns import pack_row, named, unpack_row, to_utf8_bytes
from lanewise.llm.tasks import make_sliced_udf, cache_per_worker

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Unicode whitespace characters.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_END_OF_FIRST_PLANE = 0x10000
_END_OF_LETTERS = 0x40000
_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_LENGTH = 64
_CHUNK_CHARS = 2**16
_END_OF_WORD = re.compile(f"[^{_WHITESPACE_CHARS}](?=[{_WHITESPACE_CHARS}])")
_TOMBSTONE = -1

Merges = dict[tuple[int, int], tuple[int, int]]


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, (rank, merged id) by symbol pair, and special tokens (never split)."""

    tokens: list[bytes]
    merges: Merges
    specials: dict[str, int]


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the characters used in vocabulary files to byte values.

    Visible Latin-1 bytes represent themselves; the rest use code points starting at U+0100.
    """
    printable = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *(
            t[flag]
            for t in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    component_types = model.get("type"), pre_tokenizer.get("type")
    return component_types == ("BPE", "ByteLevel") and not any(unsupported_options)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a byte-level BPE ``tokenizer.json``, defaulting to the one in ``$TOKENIZER_DIR``.

    The file is read only on the driver. Other tokenizer types raise ``ValueError``.
    """
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
    )
    config = json.loads(file.read_bytes())
    if not _is_plain_byte_level(config):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer.")
    token_to_id = config["model"]["vocab"]
    char_to_byte = _build_char_to_byte_map()
    specials = {token["content"]: token["id"] for token in config["added_tokens"]}
    tokens = [b""] * (max((token_to_id | specials).values()) + 1)
    for token, token_id in (token_to_id | specials).items():
        tokens[token_id] = (
            token.encode() if token in specials else bytes(map(char_to_byte.get, token))
        )
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    merges = {
        (token_to_id[a], token_to_id[b]): (rank, token_to_id[a + b])
        for rank, (a, b) in enumerate(pairs)
    }
    return Vocabulary(tokens, merges, specials)


@cache
def _build_pretokenizer_pattern(end: int) -> str:
    """Build the standard regex matching contractions, words, numbers, symbols and whitespace.

    The pattern is valid for code points below ``end``. Letter and number classes come from Arrow,
    whose Unicode version matches the tokenizers library; Python's is older.
    """
    code_points = np.r_[:0xD800, 0xE000:end]
    characters = pa.array(map(chr, code_points.tolist()))

    def build_char_ranges(mask: pa.Array) -> str:
        selected = code_points[mask.to_numpy(zero_copy_only=False)]
        runs = np.split(selected, np.flatnonzero(np.diff(selected) > 1) + 1)
        return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)

    letters = build_char_ranges(pc.utf8_is_alpha(characters))
    numbers = build_char_ranges(pc.utf8_is_numeric(characters))
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{_WHITESPACE_CHARS}{letters}{numbers}]+"
        f"|[{_WHITESPACE_CHARS}]+(?![^{_WHITESPACE_CHARS}])|[{_WHITESPACE_CHARS}]+"
    )


def _iter_text_chunks(text: str) -> Iterator[str]:
    """Yield chunks of about ``_CHUNK_CHARS`` characters, splitting only at piece boundaries.

    Materializing all pieces of a long text at once would use thirty times its size in memory.
    """
    start = 0
    while boundary := _END_OF_WORD.search(text, start + _CHUNK_CHARS):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Merge adjacent symbols until no merge applies, lowest rank first and leftmost on ties."""
    symbols = [_TOMBSTONE, *symbols, _TOMBSTONE]
    prev_idx = list(range(-1, len(symbols) - 1))
    next_idx = list(range(1, len(symbols) + 1))
    candidates = enumerate(map(merges.get, zip(symbols, symbols[1:])))
    queue = [(merge, left) for left, merge in candidates if merge]
    heapq.heapify(queue)
    while queue:
        merge, left = heapq.heappop(queue)
        right = next_idx[left]
        if merges.get((symbols[left], symbols[right])) != merge:
            continue
        symbols[left], symbols[right] = merge[1], _TOMBSTONE
        next_idx[left] = next_idx[right]
        prev_idx[next_idx[left]] = left
        for start in (prev_idx[left], left):
            if merge := merges.get((symbols[start], symbols[next_idx[start]])):
                heapq.heappush(queue, (merge, start))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class _PieceCache(dict):
    """Cache of packed token ids for each piece, computed on first access."""

    def __init__(self, tokens: list[bytes], merges: Merges) -> None:
        self._of_byte = {
            token[0]: token_id
            for token_id, token in enumerate(tokens)
            if len(token) == 1
        }
        self._merges = merges

    def __missing__(self, piece: str) -> bytes:
        symbols = [self._of_byte[byte] for byte in piece.encode()]
        packed_ids = array("i", merge_symbols(symbols, self._merges)).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            # Evict the newest half, since frequent pieces tend to be cached early.
            for _ in range(_MAX_CACHED_PIECES // 2):
                self.popitem()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed_ids
        return packed_ids


class _Codec:
    def __init__(
        self,
        tokens: list[bytes],
        merges: Merges,
        specials: dict[str, int],
        patterns: list[str],
    ) -> None:
        self._tokens = pa.array([*tokens, b""], pa.binary())
        self._packed = _PieceCache(tokens, merges)
        # A pattern limited to the Basic Multilingual Plane is 3x as fast and covers most texts.
        self._common, self._complete = map(re.compile, patterns)
        self._beyond_first_plane = re.compile("[\U00010000-\U0010ffff]")
        self._specials = {
            token: array("i", [token_id]).tobytes()
            for token, token_id in specials.items()
        }
        longest_first = map(re.escape, sorted(specials, key=len, reverse=True))
        self._around_specials = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def _encode_window(self, text: str) -> bytes:
        pattern = (
            self._complete if self._beyond_first_plane.search(text) else self._common
        )
        return b"".join(map(self._packed.__getitem__, pattern.findall(text)))

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self._encode_window, _iter_text_chunks(text)))

    def _encode_text(self, text: bytes) -> bytes:
        parts = self._around_specials.split(text.decode(errors="replace"))
        return b"".join(
            self._specials.get(part) or self._encode_plain(part) for part in parts
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        ids = [
            np.frombuffer(self._encode_text(text), np.int32)
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, end_offsets), token_bytes), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )


def _make_codec_getter(spark: SparkSession, vocabulary: Vocabulary):
    patterns = [
        _build_pretokenizer_pattern(_END_OF_FIRST_PLANE),
        _build_pretokenizer_pattern(_END_OF_LETTERS),
    ]
    return cache_per_worker(
        spark,
        _Codec,
        vocabulary.tokens,
        vocabulary.merges,
        vocabulary.specials,
        patterns,
    )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each row's full text into ``token_ids``, replacing any column of that name.

    Null and empty texts produce no tokens. There is no truncation, padding or insertion of special
    tokens, but a special token that appears in the text is encoded as its id. Rows are processed
    independently, so duplicates are preserved.
    """
    get_codec = _make_codec_getter(docs_df.sparkSession, vocabulary)
    encode_udf = make_sliced_udf(lambda texts: get_codec().encode(texts), "array<int>")
    return unpack_row(
        pack_row(docs_df, token_ids=encode_udf(to_utf8_bytes(text_col))), "token_ids"
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into ``decoded``, replacing any column of that name.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    get_codec = _make_codec_getter(df.sparkSession, vocabulary)
    decode_udf = make_sliced_udf(
        lambda id_lists: get_codec().decode(id_lists), "string"
    )
    return unpack_row(pack_row(df, decoded=decode_udf(named(ids_col))), "decoded")


def round_trip(
    docs_df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Compute ``decode(encode(docs_df))`` with one Python UDF instead of two."""
    get_codec = _make_codec_getter(docs_df.sparkSession, vocabulary)
    return_type = "token_ids array<int>, decoded string"
    round_trip_udf = make_sliced_udf(
        lambda texts: get_codec().round_trip(texts), return_type
    )
    result_df = pack_row(docs_df, coded=round_trip_udf(to_utf8_bytes(text_col))).select(
        "row", "coded.*"
    )
    return unpack_row(result_df, "token_ids", "decoded")
