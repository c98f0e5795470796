"""Tests that hashed words and shingles agree with plain string splitting."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlens.llm.words import (
    bare_words,
    chunk_slices,
    shingles,
    spaced_words,
    sanitize_utf8,
)
from tests.llm.support import shingle_set

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "abcdefgh",
    "\x00",
    " ",
    "\n",
    "\x0b",
    " ",
    ",",
    "“",
    "7",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
)


@settings(deadline=None, database=None, max_examples=200)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_hashed_shingle_overlaps_match_reference(texts, width, use_bare_words):
    column = pa.array(["cut off", *texts], pa.string())[1:]
    hashed = shingles(
        (bare_words if use_bare_words else spaced_words)(column).hashes(), width
    ).distinct()
    expected = [shingle_set(text, width, use_bare_words) for text in texts]
    assert hashed.sizes.tolist() == [len(items) for items in expected]
    overlaps = [len(set(left) & set(right)) for left in hashed for right in hashed]
    assert overlaps == [len(left & right) for left in expected for right in expected]


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = ["a" * 40, *("a" * i + "b" + "a" * (39 - i) for i in range(40)), "a" * 41]
    assert spaced_words(pa.array([" ".join(words)])).hashes().distinct().sizes == [
        len(words)
    ]


def test_each_text_belongs_to_exactly_one_chunk():
    texts = pa.array(["abc", None, "x" * 50, "", "de", "fghij", "k"])
    chunks = [texts[chunk].to_pylist() for chunk in chunk_slices(texts, limit=6)]
    assert chunks == [["abc", None, "x" * 50], ["", "de"], ["fghij"], ["k"]]
    assert not list(chunk_slices(texts[:0]))


def test_replaces_invalid_utf8_bytes():
    # Deliberately corrupted for the test.
    malformed_texts = pa.array([b"ok \xff Go", b"fine"]).view(pa.string())
    assert sanitize_utf8(malformed_texts).to_pylist() == ["ok � Go", "fine"]
    assert bare_words(malformed_texts).starts.sizes.tolist() == [2, 1]
