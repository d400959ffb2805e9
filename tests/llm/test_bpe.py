import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from lanewise.llm import bpe, queries
from lanewise.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    make_documents,
    with_conflicting_columns,
)
from tests.support import rows_of


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def library(folder) -> Tokenizer:
    return Tokenizer.from_file(str(folder / bpe.DEFAULT_VOCABULARY))


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.load_vocabulary()


def test_merges_by_rank_then_left_to_right_and_skips_stale_merges():
    merges = {(1, 2): (0, 5), (0, 1): (1, 6), (0, 0): (2, 7), (7, 5): (3, 8)}
    assert bpe.merge_symbols([0, 1, 2], merges) == [0, 5]
    assert bpe.merge_symbols([0, 0, 0], merges) == [7, 0]
    assert bpe.merge_symbols([0, 0, 1, 2, 0, 1], merges) == [8, 6]
    assert bpe.merge_symbols([], merges) == []


def test_edge_case_texts_match_reference_ids_and_round_trip(spark, library, vocabulary):
    rng = random.Random(0)
    fragments = [
        *"aeT1\u0663 \n\t\r\x1c\x85\xa0'.é漢😀\u0301",
        "'s",
        "'LL",
        "  ",
        "the",
    ]
    fragments += ["<|endoftext|>", "<|"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)),
    ]
    decoded_df = bpe.decode(
        bpe.encode(with_conflicting_columns(make_documents(spark, texts)), vocabulary),
        vocabulary,
    )
    assert rows_of(decoded_df, "doc_id", "token_ids", "decoded") == [
        (i, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for i, text in enumerate(texts)
    ]
    assert_preserves_conflicting_columns(decoded_df, [])


def test_chunking_long_texts_preserves_tokens(spark, library, vocabulary):
    rng = random.Random(2)
    fragments = [*"a1. \n\t\xa0\x1c😀", "'s", "   ", "\n\n", "the"]
    texts = [
        "".join(rng.choices(fragments, k=400_000)),
        " " * 70_000 + "a  b",
        "a" * 65_537 + " ",
    ]
    actual = rows_of(
        bpe.encode(make_documents(spark, texts), vocabulary), "doc_id", "token_ids"
    )
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [i for i, ids in actual if ids != expected[i].ids] == []


def test_pre_tokenization_matches_reference_for_every_code_point(
    spark, library, vocabulary
):
    """A contraction stays intact after a letter or digit but is split after a symbol."""
    characters = [chr(n) for n in range(0x40000) if not 0xD800 <= n < 0xE000]
    texts = ["'s".join(characters[n : n + 500]) for n in range(0, len(characters), 499)]
    actual = rows_of(
        bpe.encode(make_documents(spark, texts), vocabulary), "doc_id", "token_ids"
    )
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [i for i, ids in actual if ids != expected[i].ids] == []


def test_decoding_arbitrary_ids_matches_reference(spark, library, vocabulary):
    rng = random.Random(1)
    id_sequences = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(20)]
        for _ in range(300)
    ]
    df = create_small_dataframe(
        spark,
        enumerate([*id_sequences, None, [None, -1]]),
        "i int, token_ids array<int>",
    )
    decoded = [text for _, text in rows_of(bpe.decode(df, vocabulary), "i", "decoded")]
    assert decoded == [
        *library.decode_batch(id_sequences, skip_special_tokens=False),
        "",
        "",
    ]


def test_token_digests_match_reference(spark, sample_dir, library):
    expected = []
    for doc_id, text in rows_of(
        queries.load(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        digests = (
            sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows_of(queries.token_digests(spark, sample_dir)) == expected


def test_rejects_non_byte_level_tokenizer(folder):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(str(folder / "word_bpe_49k.json"))
