"""Batch encoding of texts to token ids, using a `tokenizers` tokenizer definition."""

import json
import os
import re
import string
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rentlens.llm.arrays import Ragged, sizes_to_offsets
from rentlens.llm.words import chunk_slices, utf8_bytes, sanitize_utf8

REMEMBERED_BYTES = 32 << 20
_PIECES_PER_CALL = 4096
_WORDS_PER_RUN = 16
# A plain word: a piece that the byte-level pre-tokenizer never splits, ending in an ASCII letter.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ÿ]*[A-Za-z]$"
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.array(
    [
        256 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n
        for n in range(256)
    ],
    "<u2",
)
# Matches a token that spans the end of a plain word and the leading space of the next.
_CROSS_WORD_PATTERN = re.compile("[A-Za-z]Ġ")
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# An added token terminates the preceding text, so it does not count as a word start either.
_ADDED_TOKEN_LEAD_BYTES = b"<["
_BREAK, _SOLID, _LETTER, _STOP = 1, 2, 4, 8
_BYTE_CLASSES = bytes(
    _BREAK * (byte in b" \n")
    | _SOLID * (byte not in _WHITESPACE_LEAD_BYTES + _ADDED_TOKEN_LEAD_BYTES)
    | _LETTER * (chr(byte) in string.ascii_letters)
    | _STOP * (byte in b'.,;:!?"#$%&()*+=@')
    for byte in range(256)
)


class TextEncoder:
    """Encodes full texts without adding special tokens. Null texts produce no ids.

    A standard byte-level BPE never merges across the start of a word, so texts are split there
    and each distinct piece is tokenized only once. This is several times faster and produces the
    same ids. Plain words need no pre-tokenization, so they are encoded in concatenated runs, which
    avoids most of the per-piece overhead. Any other tokenizer receives the texts unsplit.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        """Build an encoder from the contents of a tokenizer file.

        If `special_as_text` is set, special token strings in a text are encoded as ordinary text.
        """
        # Disable parallelism because a Spark task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        config = json.loads(tokenizer_json)
        self._token_bytes = _token_bytes(config) if _splits_at_words(config) else None
        self._unsplit = None
        if self._token_bytes is not None:
            # The model's cache does not help with deduplicated pieces, and its memory outlives the task.
            self._tokenizer.model._resize_cache(0)
            if _preserves_word_boundaries(config["model"]):
                self._unsplit = Tokenizer(self._tokenizer.model)
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the uint32 token ids of each text."""
        texts = sanitize_utf8(texts).fill_null("")
        if self._token_bytes is None:
            ids_per_text = [
                ids
                for chunk in chunk_slices(texts)
                for ids in self._run(texts[chunk].to_pylist())
            ]
            return Ragged.of_sizes(
                np.concatenate(ids_per_text), [len(ids) for ids in ids_per_text]
            )
        pieces, text_offsets = _pieces(utf8_bytes(texts))
        dict_encoded = pieces.dictionary_encode()
        piece_ids = self._ids_of(dict_encoded.dictionary)
        ids = pa.LargeListArray.from_arrays(piece_ids.bounds, piece_ids.values).take(
            dict_encoded.indices
        )
        return Ragged(ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets])

    def _run(self, inputs: list, pieces: bool = False) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, pieces, add_special_tokens=False
        )
        return [np.array(encoding.ids, np.uint32) for encoding in encodings]

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._known_ids = Ragged.of_sizes(np.empty(0, np.uint32), [])

    def _ids_of(self, distinct_pieces: pa.Array) -> Ragged:
        if self._known.nbytes > REMEMBERED_BYTES:
            self._forget()
        # Probe the few distinct pieces with the cached ones to keep the hash table small.
        input_indices = (
            pc.index_in(self._known, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        if cache_misses.size:
            is_plain = self._are_plain(distinct_pieces.take(cache_misses))
            word_indices = cache_misses[is_plain]
            other_indices = cache_misses[~is_plain]
            cache_indices[np.append(word_indices, other_indices)] = len(
                self._known
            ) + np.arange(len(cache_misses))
            self._learn(
                distinct_pieces.take(word_indices), distinct_pieces.take(other_indices)
            )
        return self._known_ids.take(cache_indices[:-1])

    def _are_plain(self, pieces: pa.Array) -> np.ndarray:
        if self._unsplit is None:
            return np.zeros(len(pieces), bool)
        return pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )

    def _run_words(self, words: pa.Array) -> np.ndarray:
        word_bytes = utf8_bytes(words)
        byte_level_text = (
            _BYTE_TO_UNICODE[word_bytes.values].tobytes().decode("utf-16-le")
        )
        run_offsets = [
            *word_bytes.bounds[:-1:_WORDS_PER_RUN].tolist(),
            len(byte_level_text),
        ]
        runs = [byte_level_text[start:end] for start, end in pairwise(run_offsets)]
        encodings = self._unsplit.encode_batch_fast(runs, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )

    def _run_pieces(self, pieces: pa.Array) -> np.ndarray:
        # `to_pylist` is several times slower because it creates an Arrow scalar for each piece.
        return self._run([pieces.to_numpy(zero_copy_only=False).tolist()], pieces=True)[
            0
        ]

    def _learn(self, words: pa.Array, others: pa.Array) -> None:
        """Batch-encode pieces and cache their ids, using token byte lengths to find piece boundaries."""
        id_batches = [
            *map(self._run_words, _batch_pieces(words)),
            *map(self._run_pieces, _batch_pieces(others)),
        ]
        pieces = pa.concat_arrays([words, others])
        ids = np.concatenate(id_batches)
        end_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), utf8_bytes(pieces).bounds[1:]
        )
        cached_ids = self._known_ids
        self._known = pa.concat_arrays([self._known, pieces])
        self._known_ids = Ragged(
            np.concatenate([cached_ids.values, ids]),
            np.append(cached_ids.bounds, end_offsets + len(cached_ids.values)),
        )


def _pieces(texts: Ragged) -> tuple[pa.Array, np.ndarray]:
    """Split texts before the last whitespace preceding a word, and between a letter and punctuation.

    Returns the pieces and each text's offsets into them.
    """
    byte_classes = np.frombuffer(
        texts.values.tobytes().translate(_BYTE_CLASSES), np.uint8
    )
    current_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[:-2] = (current_class & _BREAK > 0) & (next_class & _SOLID > 0)
    # Ignore the lookahead at a text's last byte, since the next byte belongs to another text.
    is_boundary[texts.bounds - 1] = False
    is_boundary[1:-1] |= (current_class & _LETTER > 0) & (next_class & _STOP > 0)
    is_boundary[texts.bounds] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(texts.values)]
    pieces = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
    return pieces, np.searchsorted(offsets, texts.bounds)


def _batch_pieces(pieces: pa.Array) -> Iterator[pa.Array]:
    return (
        pieces[start : start + _PIECES_PER_CALL]
        for start in range(0, len(pieces), _PIECES_PER_CALL)
    )


def _preserves_word_boundaries(model: dict) -> bool:
    """Return whether plain words produce the same tokens concatenated as they do separately."""
    return not model.get("ignore_merges") and not any(
        map(_CROSS_WORD_PATTERN.search, model["vocab"])
    )


def _splits_at_words(config: dict) -> bool:
    """Return whether tokens cover every input byte and never span a `_pieces` boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    contents = pa.array([token["content"] for token in added_tokens], pa.string())
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and all(
            token["content"].encode()[0] in _ADDED_TOKEN_LEAD_BYTES
            for token in added_tokens
        )
        and not any(
            space in token["content"] for token in added_tokens for space in " \n"
        )
        and len(_pieces(utf8_bytes(contents))[0]) == len(added_tokens)
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return byte lengths indexed by token id. Byte-level vocabularies use one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    table = np.zeros(max(lengths) + 1, np.int64)
    table[list(lengths)] = list(lengths.values())
    return table
