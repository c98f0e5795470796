"""Simple-8b (Anh and Moffat, 2010) for unsigned 32-bit ids, with escapes and a block index.

The top 4 bits of a 64-bit word select how the other 60 are split into slots, filled from the least
significant bit. A slot of all ones is an escape: its id is the next entry in a separate list. A
word has at most one escape, and only if it saves space, e.g. for one rare id among frequent ones.

No word spans two blocks of `BLOCK_IDS` ids, so any range of ids can be decoded independently. All
numbers are little-endian:

    header    "S8B1", bytes per escaped id (uint32: 2 or 4), number of ids (uint64)
    offsets   for each block and for the end: word offset, escape offset (2 x uint32)
    words     uint64 each
    escapes   uint16 or uint32 each
"""

import struct
from collections.abc import Iterator

import numpy as np

from rentlens.llm.arrays import sizes_to_offsets

BLOCK_IDS = 512
# For each selector: the number of slots per word, and the bit width of each slot.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_MAGIC = b"S8B1"
_HEADER = "<4sIQ"
_HEADER_BYTES = struct.calcsize(_HEADER)
_SELECTOR_SHIFT = np.uint64(60)
_WIDEST = len(SLOTS) - 1
_TOO_WIDE = 255


def encode(ids: np.ndarray) -> bytes:
    """Encode ids in the range 0 to 2 ** 32 - 1 as a Simple-8b stream."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 2**32:
        raise ValueError("ids must fit an unsigned 32-bit integer")
    escape_bytes = 2 if ids.max(initial=0) < 2**16 else 4
    starts, selectors = _choose_words(ids, 8 * escape_bytes)
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    is_escaped = np.zeros(len(ids), bool)
    for word_indices, positions, shifts, slot_mask in _slots_by_selector(
        starts, selectors
    ):
        slots = np.minimum(ids[positions].astype(np.uint64), slot_mask)
        is_escaped[positions[slots == slot_mask]] = True
        words[word_indices] |= np.bitwise_or.reduce(slots << shifts)
    escapes = np.flatnonzero(is_escaped)
    blocks = np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS)
    offsets = np.column_stack(
        [np.searchsorted(starts, blocks), np.searchsorted(escapes, blocks)]
    )
    body = (
        offsets.astype("<u4"),
        words.astype("<u8"),
        ids[escapes].astype(f"<u{escape_bytes}"),
    )
    return b"".join([struct.pack(_HEADER, _MAGIC, escape_bytes, len(ids)), *body])


def decode(
    packed: bytes | np.ndarray, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the ids ``[start:stop]`` as uint32, unpacking only the blocks that contain them."""
    magic, escape_bytes, n_ids = struct.unpack_from(_HEADER, packed)
    if magic != _MAGIC:
        raise ValueError("these bytes are not a Simple-8b stream")
    n_blocks = -(-n_ids // BLOCK_IDS)
    offsets = np.frombuffer(packed, "<u4", 2 * (n_blocks + 1), _HEADER_BYTES).reshape(
        -1, 2
    )
    words_offset = _HEADER_BYTES + offsets.nbytes
    words = np.frombuffer(packed, "<u8", offsets[-1, 0], words_offset)
    escapes = np.frombuffer(
        packed, f"<u{escape_bytes}", offsets[-1, 1], words_offset + words.nbytes
    )

    start, stop, _ = slice(start, stop).indices(n_ids)
    first_block = start // BLOCK_IDS
    word_range, escape_range = offsets[[first_block, -(-stop // BLOCK_IDS)]].T
    ids = _unpack(words[slice(*word_range)], escapes[slice(*escape_range)])
    return ids[start - first_block * BLOCK_IDS :][: max(stop - start, 0)]


def _unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    offsets = sizes_to_offsets(SLOTS[selectors])
    ids = np.zeros(offsets[-1], np.uint32)
    is_escaped = np.zeros(offsets[-1], bool)
    for word_indices, positions, shifts, slot_mask in _slots_by_selector(
        offsets, selectors
    ):
        slots = (words[word_indices] >> shifts) & slot_mask
        ids[positions] = slots.astype(np.uint32)
        is_escaped[positions[slots == slot_mask]] = True
    ids[is_escaped] = escapes
    return ids


def _slots_by_selector(starts: np.ndarray, selectors: np.ndarray) -> Iterator[tuple]:
    """Yield word indices, id positions (slots x words), shifts and slot mask per selector in use."""
    for selector in np.flatnonzero(BITS).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        if word_indices.size:
            slot = np.arange(SLOTS[selector])[:, None]
            bits = int(BITS[selector])
            shifts = (slot * bits).astype(np.uint64)
            yield word_indices, starts[word_indices] + slot, shifts, np.uint64(
                2**bits - 1
            )


def _choose_words(ids: np.ndarray, escape_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedily choose each word's start position and selector, vectorized over all blocks."""
    no_escape, with_escape = _densest_selectors(ids)
    densest_by_length = np.searchsorted(-SLOTS, -np.arange(BLOCK_IDS + 1))
    escape_saves_bits = (64 + escape_bits) / SLOTS[:, None] < 64 / SLOTS
    selectors = np.full(len(ids), _TOO_WIDE, np.uint8)
    pos = np.arange(0, len(ids), BLOCK_IDS)
    end = np.minimum(pos + BLOCK_IDS, len(ids))
    while pos.size:
        min_selector = densest_by_length[end - pos]
        denser = np.maximum(with_escape[pos], min_selector)
        wider = np.maximum(no_escape[pos], min_selector)
        selectors[pos] = selector = np.where(
            escape_saves_bits[denser, wider], denser, wider
        )
        pos += SLOTS[selector]
        pos, end = pos[pos < end], end[pos < end]
    starts = np.flatnonzero(selectors != _TOO_WIDE)
    return starts, selectors[starts]


def _densest_selectors(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the densest selectors for a word starting at each id, without and with an escape."""
    n_ids = len(ids)
    # The all-ones value is reserved for escapes, so use the bit width of id + 1; only 0 needs no bits.
    bit_widths = np.full(n_ids + SLOTS[0], _TOO_WIDE, np.uint8)
    bit_widths[:n_ids] = np.frexp(ids + 1.0)[1] * (ids > 0)
    widest = bit_widths[:n_ids].copy()
    second_widest = np.zeros(n_ids, np.uint8)
    no_escape, with_escape = np.full((2, n_ids), _WIDEST, np.uint8)
    for selector in reversed(range(_WIDEST)):
        for slot in range(SLOTS[selector + 1], SLOTS[selector]):
            np.maximum(
                second_widest,
                np.minimum(widest, bit_widths[slot : slot + n_ids]),
                out=second_widest,
            )
            np.maximum(widest, bit_widths[slot : slot + n_ids], out=widest)
        bits = int(BITS[selector])
        fits = (second_widest if bits else widest) <= bits
        if not fits.any():
            break
        with_escape -= fits
        no_escape -= widest <= bits
    return no_escape, with_escape
