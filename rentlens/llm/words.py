"""64-bit hashing of words and word shingles, computed directly on the UTF-8 bytes of full texts.

Null texts are treated as empty throughout.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentlens.llm.arrays import Ragged, hash_combine, concat_ranges, run_starts

# Intermediate arrays use about 40 bytes per byte of text, so tasks process text in small chunks.
CHUNK_BYTES = 1 << 20

_BLANK = ord(" ")
_ASCII_SPACE_TO_BLANK = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_ASCII_PUNCTUATION_TO_BLANK = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _BLANK for byte in range(256)
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as word start offsets into `data` (grouped by text) and byte lengths."""

    data: bytes
    starts: Ragged
    lengths: np.ndarray

    def hashes(self) -> Ragged:
        """Return the word hashes of each text, in order."""
        hashes = hash_combine(self.lengths, self.prefixes(8).values)
        long_words = np.flatnonzero(self.lengths > 8)
        tail_block_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_block_counts)
        offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_blocks = self._read(
            self.starts.values[word_indices] + offsets,
            self.lengths[word_indices] - offsets,
        )
        np.add.at(hashes, word_indices, hash_combine(-offsets, tail_blocks))
        return Ragged(hashes, self.starts.bounds)

    def prefixes(self, width: int) -> Ragged:
        """Return the first `width` bytes (at most 8) of each word, packed into a uint64."""
        packed = self._read(self.starts.values, np.minimum(self.lengths, width))
        return Ragged(packed, self.starts.bounds)

    def _read(self, offsets: np.ndarray, widths: np.ndarray) -> np.ndarray:
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_windows[offsets] & _LOW_BYTE_MASKS[np.minimum(widths, 8)]


def spaced_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing only A to Z."""
    return _split(utf8_bytes(texts), _ASCII_SPACE_TO_BLANK)


def bare_words(texts: pa.Array) -> Words:
    """Extract lowercased runs of Unicode letters and digits."""
    lowered = pc.utf8_lower(sanitize_utf8(texts))
    cleaned = pc.replace_substring_regex(lowered, _NON_ASCII_PUNCTUATION_PATTERN, " ")
    return _split(utf8_bytes(cleaned), _ASCII_PUNCTUATION_TO_BLANK)


def skipgrams(words: Ragged, offsets: tuple[int, ...]) -> Ragged:
    """Hash every skip-gram with the given ascending word `offsets` that fits within its text."""
    counts = np.maximum(words.sizes - offsets[-1], 0)
    num_windows = max(len(words.values) - offsets[-1], 0)
    hashes = hash_combine(
        *(words.values[offset : offset + num_windows] for offset in offsets)
    )
    return Ragged.of_sizes(hashes[concat_ranges(words.bounds[:-1], counts)], counts)


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each window of `width` words, in order. Shorter non-empty texts produce one shingle."""
    pad_sizes = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_sizes), 0)
    return skipgrams(
        Ragged.of_sizes(padded, words.sizes + pad_sizes), tuple(range(width))
    )


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return Ragged(
        np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes, which Spark does not reject, with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in utf8_bytes(texts)]
        )
    return texts


def chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each covering at most `limit` bytes plus one text."""
    chunk_starts = np.flatnonzero(run_starts(utf8_bytes(texts).bounds[:-1] // limit))
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def _split(texts: Ragged, translation_table: bytes) -> Words:
    """Split at text boundaries and on bytes that `translation_table` maps to spaces."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != _BLANK
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = edges[::2].copy()
    bounds = np.searchsorted(starts, texts.bounds + np.arange(len(texts.bounds)))
    return Words(data, Ragged(starts, bounds), edges[1::2] - starts)
