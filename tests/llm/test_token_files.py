"""Tests that token ids match the tokenizer's output and round-trip through packing and storage."""

import os
import struct
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rentlens.llm import simple8b, tokenizing
from rentlens.llm.mixing import mix_sources, assign_cyclic_weights
from rentlens.llm.token_files import read_tokens, read_window, write_tokens
from rentlens.llm.tokenizing import TextEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

BOUNDARY_TOKEN_IDS = [
    0,
    1,
    2,
    3,
    1022,
    1023,
    2**15 - 1,
    2**16 - 1,
    2**16,
    2**30 - 1,
    2**32 - 1,
]
RUNS = st.lists(
    st.tuples(
        st.sampled_from(BOUNDARY_TOKEN_IDS), st.sampled_from([1, 1, 2, 7, 59, 130, 600])
    )
)
TEXT_FRAGMENTS = [
    *" \n\t\r.,!'sé7  　\x85\x1c\x00語😀",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@settings(deadline=None, database=None)
@given(RUNS, st.integers(0, 2000), st.integers(0, 2000))
def test_simple8b_round_trips_full_arrays_and_slices(runs, start, stop):
    ids = np.array(
        [value for value, run_length in runs for _ in range(run_length)], np.uint32
    )
    packed = simple8b.encode(ids)
    assert simple8b.decode(packed).tolist() == ids.tolist()
    assert simple8b.decode(packed, start, stop).tolist() == ids[start:stop].tolist()


def test_simple8b_escapes_large_id_among_small_ids():
    ids = [1, 2, 3, 50_000, 5, 6, 7, 100]
    word = 8 << 60 | sum(min(value, 127) << 7 * slot for slot, value in enumerate(ids))
    expected = struct.pack("<4sIQ 4I Q H", b"S8B1", 2, 8, 0, 0, 1, 1, word, 50_000)
    assert simple8b.encode(np.array(ids)) == expected


def test_simple8b_rejects_invalid_bytes_and_out_of_range_ids():
    with pytest.raises(ValueError, match="Simple-8b"):
        simple8b.decode(bytes(40))
    with pytest.raises(ValueError, match="32-bit"):
        simple8b.encode(np.array([-1]))


@pytest.mark.parametrize(
    "name, as_text",
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_piecewise_encoding_matches_full_text_encoding(name, as_text, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 30_000)
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    rng = Random(1)
    tokenizer.encode_special_tokens = as_text
    encoder = TextEncoder(tokenizer_file(name).read_text(encoding="utf-8"), as_text)
    for max_fragments in (0, 4, 20, 20, 20, 20):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))
            for _ in range(1500)
        ]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_plain_words_are_batched_without_changing_token_ids(monkeypatch):
    rng = Random(4)
    individual_pieces = []
    original_run = TextEncoder._run

    def spy_run(encoder, inputs, pieces=False):
        individual_pieces.extend(inputs[0])
        return original_run(encoder, inputs, pieces)

    monkeypatch.setattr(TextEncoder, "_run", spy_run)
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    encoder = TextEncoder(tokenizer_file().read_text(encoding="utf-8"))

    def assert_matches_tokenizer(texts: list[str]) -> None:
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected

    assert_matches_tokenizer([generate_text(rng, 500) for _ in range(20)])
    assert not [
        piece for piece in individual_pieces if piece[0] == " " and piece[-1].isascii()
    ]
    assert_matches_tokenizer(
        [
            f"a {char}s b{char}t c{char} d{char}{char} e"
            for char in map(chr, range(0x180))
        ]
    )


def test_token_stream_stores_rows_in_id_order(large, tmp_path):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(400)) for _ in range(80)),
    ]
    rows = list(zip(rng.sample(range(-50, 2**40), len(texts)), texts, strict=True))
    rows += [rows[20], (rows[20][0], "another text under that id")]
    docs_df = documents(large, [*rows, (None, "no id")])
    write_tokens(docs_df, str(tmp_path), tokenizer_file(), end_id=2, shard_bytes=50_000)

    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    stream = []
    expected = []
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert_same_rows(read_tokens(large, str(tmp_path)), expected)
    assert (
        read_window(large, str(tmp_path), 700, len(stream) - 1500).tolist()
        == stream[700:-800]
    )
    assert not read_window(large, str(tmp_path), len(stream), 10).size
    segment_files = list((tmp_path / "segments").glob("*.parquet"))
    assert len(segment_files) > 4
    assert sum(file.stat().st_size for file in segment_files) < 2.5 * len(stream)


def test_token_stream_preserves_interleaved_mix_order(spark, tmp_path):
    rng = Random(3)
    rows = [(n, generate_text(rng, 10), "ab"[n >= 30]) for n in range(80)]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string, source string", [*rows, rows[0]])
    )
    mix = mix_sources(docs_df, assign_cyclic_weights(docs_df, (3, 1)))
    write_tokens(
        mix.turns(docs_df), str(tmp_path), tokenizer_file(), end_id=2, order="offset"
    )

    stored_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    schedule = mix.schedule.orderBy("offset").collect()
    assert [row.doc_id for row in stored_rows] == [entry.doc_id for entry in schedule]
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    for row in stored_rows:
        ids = tokenizer.encode(rows[row.doc_id][1], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, 2]
    sources = "".join(rows[row.doc_id][2] for row in stored_rows)
    assert [sources[start : start + 4].count("a") for start in range(0, 80, 4)] == [
        3
    ] * 20
