"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.llm.bpe import (
    BYTE_BPE_FILE,
    SHORT_WORD_BYTES,
    ByteBpe,
    decode,
    encode,
    vocabulary_path,
)
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_text

TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|endof",
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "the",
    "aaa",
    "é",
    "7",
    "\u3000",
    "\x1f",
    "!",
    "😀",
]


@pytest.fixture(scope="module")
def vocabulary() -> ByteBpe:
    return ByteBpe.from_file(vocabulary_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_path(BYTE_BPE_FILE)))


def assert_same_encoding(
    texts: list[str], vocabulary: ByteBpe, reference_tokenizer: Tokenizer
) -> None:
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    expected = reference_tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [
        text[:40]
        for text, actual, ref in zip(texts, ids.to_pylist(), expected)
        if actual != ref.ids
    ] == []
    assert vocabulary.decode(ids) == texts


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=5
    )
)
def test_encoding_matches_reference_for_arbitrary_text(vocabulary, library, texts):
    assert_same_encoding(texts, vocabulary, library)


def test_encodes_words_near_and_far_above_short_word_limit(vocabulary, library):
    rng = random.Random(0)
    lengths = [*range(SHORT_WORD_BYTES - 2, SHORT_WORD_BYTES + 3), 20_000]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in ("a", "=-", " ", "theaino")
    ]
    assert_same_encoding(texts, vocabulary, library)


def test_character_classes_match_reference(vocabulary, library):
    characters = [
        chr(codepoint)
        for codepoint in range(0x34000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = [
        "'s".join(characters[start : start + 64]) + "'s"
        for start in range(0, len(characters), 64)
    ]
    assert_same_encoding(
        texts + [f"\n\n{char}a" for char in characters[:0x3100]], vocabulary, library
    )


def test_groups_spaces_with_preceding_whitespace(vocabulary, library):
    texts = [
        f" a{chr(codepoint)}{suffix}"
        for codepoint in range(0x3100)
        for suffix in (" ", "  b", " \xa0 \xa0\n")
    ]
    assert_same_encoding(texts, vocabulary, library)


def test_does_not_split_added_tokens_with_letters_and_spaces(library, tmp_path):
    extended = Tokenizer.from_str(library.to_str())
    path = str(tmp_path / "extended.json")
    extended.add_special_tokens(["zq", "[next page]", "zq zq"])
    extended.save(path)
    texts = [
        "azqb",
        " zq",
        "one [next page] two  [next page]",
        "",
        "a zq zq zq",
        "[next",
        " page] plain words",
    ]
    assert_same_encoding(texts, ByteBpe.from_file(path), extended)


def test_sliced_batch_encoding_matches_full_batch(vocabulary):
    texts = pa.array(["one two", " three", None, "", "four  five\n", " six"])
    assert (
        vocabulary.encode(texts[1:5]).to_pylist()
        == vocabulary.encode(texts).to_pylist()[1:5]
    )


@settings(deadline=None)
@given(ids=st.lists(st.integers(90, 260) | st.integers(50_250, 50_260)))
def test_decoding_matches_reference_for_invalid_utf8_and_unknown_ids(
    vocabulary, library, ids
):
    assert vocabulary.decode(pa.array([ids], pa.list_(pa.int32()))) == [
        library.decode(ids, skip_special_tokens=False)
    ]


def test_round_trips_edge_case_rows(documents, vocabulary, library):
    docs = documents(
        [
            *EDGE_CASE_TEXTS,
            (None, "same"),
            (None, "same"),
            make_random_text(400_000, seed=1),
        ]
    )
    docs = docs.withColumns({"token_ids": F.lit("mine"), "result": F.lit("mine")})
    rows = decode(encode(docs, vocabulary), vocabulary).toArrow().to_pylist()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    for row in rows:
        assert (
            row["token_ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert (row["decoded"], row["result"]) == (row["text"] or "", "mine")


def test_handles_null_ids_and_empty_input(documents, frame, vocabulary):
    decoded = decode(
        frame([(None,), ([64, None, -1, 65],)], "token_ids array<int>"), vocabulary
    )
    assert sorted(row.decoded for row in decoded.collect()) == ["", "ab"]
    assert decode(encode(documents([]), vocabulary), vocabulary).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(vocabulary_path("word_bpe_49k.json"))
