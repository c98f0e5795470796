"""Generate candidate PII segments and extract their segment-level features.

A token is an alphanumeric run or any other single non-whitespace character. A candidate lies within
one line and contains a cue: a digit, an @, or a spelled-out "[at]" or "dot". Text with no cue nearby
is therefore very cheap to process. Features are computed from prefix sums, so the cost per
candidate is independent of its length.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np

from rentlens.llm.arrays import sizes_to_offsets, hash_combine, concat_ranges
from rentlens.llm.pii_patterns import LUHN_DOUBLED
from rentlens.llm.semi_crf import FEATURE_BITS, MAX_SEGMENT_TOKENS, Segments

CUE_PATTERN = r"[0-9@]|[\[({ ](?:dot|DOT)[\])} ]|[\[({](?:at|AT)[\])}]"

# Padding between texts: enough tokens to cover the feature lookback, each on its own line.
_TEXT_SEPARATOR = "\n\x01\n\x01\n\x01\n"
_VALUE_PUNCTUATION = "@.-_+:/()[]"
_STARTS_PER_BATCH = 4096
_NO_GAP, _BLANK, _LINE_BREAK = range(3)
_HASH_BASE = 0x100000001B3


class _RangeHash:
    """Position-independent polynomial hash of any range of `values`."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values), _HASH_BASE, np.uint64).cumprod()
        self._sums = np.append(np.uint64(0), (values * powers).cumsum())
        self._inverse = np.full(
            len(values), pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._inverse[start]


class Tokens:
    """Tokens of concatenated texts; `start`, `end` and `text_start` are code point offsets."""

    def __init__(self, texts: Sequence[str]):
        joined = _TEXT_SEPARATOR.join(["", *texts, ""])
        self.text_start = sizes_to_offsets(
            [len(text) + len(_TEXT_SEPARATOR) for text in texts]
        ) + len(_TEXT_SEPARATOR)
        code_points = _code_points(joined)
        characters = code_points.view("U1")
        is_alnum = np.strings.isalnum(characters)
        is_nonspace = ~np.strings.isspace(characters)
        is_boundary = ~np.concatenate([[False], is_alnum[1:] & is_alnum[:-1], [False]])
        self.start = np.flatnonzero(is_nonspace & is_boundary[:-1])
        self.end = np.flatnonzero(is_nonspace & is_boundary[1:]) + 1
        cue_offsets = [
            (cue.start() + cue.end() - 1) // 2
            for cue in re.finditer(CUE_PATTERN, joined)
        ]
        self._cues = np.unique(np.searchsorted(self.end, cue_offsets, "right"))
        self._line = np.searchsorted(
            np.flatnonzero(code_points == ord("\n")), self.start
        )
        starts_line = np.diff(self._line, prepend=0) > 0
        is_adjacent = self.start == np.roll(self.end, 1)
        self._gap = np.select(
            [starts_line, is_adjacent], [_LINE_BREAK, _NO_GAP], _BLANK
        )
        self._read_digits(code_points)
        self._read_words(code_points, is_alnum[self.start])

    def candidates(self) -> Iterator[Segments]:
        """Yield all candidate segments in batches of bounded size."""
        near_cue = np.zeros(len(self.start), bool)
        for distance in range(MAX_SEGMENT_TOKENS):
            near_cue[np.maximum(self._cues - distance, 0)] = True
        starts = np.flatnonzero(near_cue)
        for offset in range(0, len(starts), _STARTS_PER_BATCH):
            first = starts[offset : offset + _STARTS_PER_BATCH]
            min_end = self._cues[np.searchsorted(self._cues, first)] + 1
            line_end = np.searchsorted(self._line, self._line[first], "right")
            n_ends = np.maximum(
                np.minimum(first + MAX_SEGMENT_TOKENS, line_end) - min_end + 1, 0
            )
            first = np.repeat(first, n_ends)
            end = concat_ranges(min_end, n_ends)
            yield Segments(first, end, self._features(first, end))

    def _read_digits(self, code_points: np.ndarray) -> None:
        """Compute prefix sums of digit counts, Luhn terms at both parities, and numbers above 255."""
        positions = np.flatnonzero(
            (code_points >= ord("0")) & (code_points <= ord("9"))
        )
        digits = code_points[positions].astype(np.int64) - ord("0")
        self._digits_before = np.searchsorted(
            positions, np.append(self.start, len(code_points))
        )
        parity = np.arange(len(digits)) % 2
        doubled = np.array(LUHN_DOUBLED)[digits]
        self._luhn = np.array(
            [sizes_to_offsets(np.where(parity == p, doubled, digits)) for p in (0, 1)]
        )
        n_digits = np.diff(self._digits_before)
        padded = np.append(digits, [0, 0, 0])
        leading_value = sum(
            padded[self._digits_before[:-1] + i] * 10 ** (2 - i) for i in range(3)
        )
        self._beyond_byte = sizes_to_offsets(
            (n_digits > 3) | (n_digits == 3) & (leading_value > 255)
        )

    def _read_words(self, code_points: np.ndarray, is_alnum: np.ndarray) -> None:
        """Compute each token's word hash, shape (e.g. "4 digits") and punctuation hash (0 if none)."""
        length = self.end - self.start
        n_digits = np.diff(self._digits_before)
        is_upper = (code_points >= ord("A")) & (code_points <= ord("Z"))
        lowercase_hash = _RangeHash(
            np.where(is_upper, code_points + (ord("a") - ord("A")), code_points)
        )
        self._word = lowercase_hash(self.start, self.end)
        self._opening = lowercase_hash(self.start, np.minimum(self.end, self.start + 4))
        is_at, is_dot = (
            np.isin(self._word, _hash_words(*forms))
            for forms in (("@", "at"), (".", "dot"))
        )
        is_number = n_digits == length
        is_literal = ~is_alnum | is_at | is_dot
        is_mixed = (n_digits > 0) & ~is_number
        is_alpha = (n_digits == 0) & ~is_literal
        length_bucket = np.searchsorted([4, 7, 11, 19, 20, 31], length)
        shapes = [
            self._word,
            hash_combine(1, np.minimum(length, 20)),
            hash_combine(2, length_bucket),
        ]
        self._shape = np.select([is_literal, is_number, is_mixed], shapes, np.uint64(0))
        self._word = np.where(n_digits > 0, self._shape, self._word)
        self._opening = np.where(
            is_number, code_points[self.start] == ord("0"), self._opening
        )
        self._rough = np.where(is_literal, self._word, np.uint64(0))
        self._shapes = _RangeHash(hash_combine(self._gap, self._shape))
        self._outline = _RangeHash(hash_combine(self._gap, self._rough))
        word_or_line_start = is_alpha | (self._gap == _LINE_BREAK)
        self._last_word = np.maximum.accumulate(
            np.arange(len(is_alpha)) * word_or_line_start
        )
        self._totals = [
            sizes_to_offsets(mask)
            for mask in (is_at, is_dot, is_alpha, is_mixed, self._gap > 0)
        ]
        self._stray_marks = sizes_to_offsets(
            ~is_alnum & ~np.isin(self._word, _hash_words(*_VALUE_PUNCTUATION))
        )
        is_nonliteral_pair = ~is_literal & np.roll(~is_literal, 1)
        self._prose_pairs = sizes_to_offsets(
            is_nonliteral_pair & (is_alpha | np.roll(is_alpha, 1))
        )

    def _features(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        word = self._word
        shape = self._shape
        gap = self._gap
        last = end - 1
        low = self._digits_before[first]
        high = self._digits_before[end]
        n_digits = np.minimum(high - low, 24)
        luhn_valid = (self._luhn[high % 2, high] - self._luhn[high % 2, low]) % 10 == 0
        octets_valid = self._beyond_byte[end] == self._beyond_byte[first]
        n_ats, n_dots, n_words, n_mixed, n_gaps = (
            total[end] - total[first] for total in self._totals
        )
        n_gaps -= gap[first] > 0
        has_other_punct = self._stray_marks[end] > self._stray_marks[first]
        has_prose = self._prose_pairs[end] > self._prose_pairs[first + 1]
        shapes = hash_combine(shape[first], self._shapes(first + 1, end))
        coarse_shapes = hash_combine(self._rough[first], self._outline(first + 1, end))
        before = hash_combine(gap[first], word[first - 1])
        after = hash_combine(gap[end], shape[end])
        templates = [
            # Whole-segment features.
            (end - first,),
            (has_other_punct,),
            (has_prose,),
            (has_other_punct | has_prose, n_ats > 0, n_dots > 0),
            (shapes,),
            (shapes, luhn_valid & (n_digits > 12)),
            (coarse_shapes,),
            (coarse_shapes, octets_valid, n_words > 0, n_mixed > 0),
            (n_digits, luhn_valid & (n_digits > 12), n_words + n_mixed > 0),
            (n_ats, np.minimum(n_dots, 4), n_gaps),
            (n_words, n_mixed, n_ats > 0, n_gaps > 0),
            # Boundary features.
            (self._opening[first], shape[first], first == last),
            (word[last], shape[last - 1], n_ats > 0),
            (gap[first], shape[first - 1], shape[first]),
            (gap[first], shape[first], gap[first + 1], shape[first + 1], first == last),
            (shape[last - 1], gap[last], shape[last], gap[end], first == last),
            (shape[last], after),
            # Context features.
            (after, gap[end + 1]),
            (before, n_gaps > 0),
            (before, word[first - 2], n_gaps > 0),
            (word[self._last_word[first - 1]], coarse_shapes),
        ]
        hashes = np.array(
            [hash_combine(index, *parts) for index, parts in enumerate(templates)]
        )
        return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hash_words(*words: str) -> np.ndarray:
    offsets = sizes_to_offsets([len(word) for word in words])
    return _RangeHash(_code_points("".join(words)))(offsets[:-1], offsets[1:])
