"""Sentence and word tokenization of scraped text. Whitespace means ASCII whitespace throughout."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    trim,
    when,
)

# Java matches a regex character class of literals with one table lookup. Mixing in ranges or other
# classes turns it into a chain of calls, which made word tokenization eight times slower.
_SENTENCE_EDGE_PATTERN = r"[^.!? \t\n\x0B\f\r]"
_SENTENCE_PATTERN = rf"{_SENTENCE_EDGE_PATTERN}(?:[^.!?]*{_SENTENCE_EDGE_PATTERN})?"

# Common abbreviations in reviews whose trailing period is not a sentence boundary.
_ABBREVIATIONS = "approx apt ave bldg blvd dr ft mr mrs ms rd sq st vs".split()
_ABBREVIATION_PATTERN = rf"(?<![\p{{L}}'])(?i:[a-z]|{'|'.join(_ABBREVIATIONS)})\."
_SENTENCE_BREAK_PATTERN = rf"(?<=[.!?][\"')]?)(?<!{_ABBREVIATION_PATTERN})\s+"


def sentences(text: Column) -> Column:
    """Split text on runs of ``.!?`` into trimmed, non-blank sentences."""
    return regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0)


def prose_sentences(text: Column) -> Column:
    """Split sentences for a language model, preserving punctuation, decimals and abbreviations."""
    segments = split(text, _SENTENCE_BREAK_PATTERN)
    return F.filter(segments, lambda segment: segment.rlike(r"[\p{L}\p{N}]"))


def has_sentence(text: Column) -> Column:
    """Return whether `sentences` would be non-empty, without splitting the text."""
    return text.rlike(_SENTENCE_EDGE_PATTERN)


def ascii_words(text: Column) -> Column:
    """Tokenize text into lowercase runs of ASCII letters, preserving order."""
    return _words(text, string.ascii_letters)


def unicode_words(text: Column) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and numbers, preserving order."""
    ascii_tokens = _words(text, string.ascii_letters + string.digits)
    return when(_is_ascii(text), ascii_tokens).otherwise(_words(text, r"\p{L}\p{N}"))


def normalised(text: Column) -> Column:
    """Lowercase ASCII letters, and collapse and trim whitespace."""
    collapsed = trim(regexp_replace(text, r"\s+", " "))
    lowercased = translate(collapsed, string.ascii_uppercase, string.ascii_lowercase)
    # Fast path: nearly all names are plain ASCII, where `lower` is equivalent and much faster.
    return when(_is_ascii(text), lower(collapsed)).otherwise(lowercased)


def _is_ascii(text: Column) -> Column:
    return length(text) == octet_length(text)


def _words(text: Column, token_chars: str) -> Column:
    """Tokenize text, using a regex only for the rare separators; splitting on spaces needs none."""
    cleaned = regexp_replace(text, f"[^ {token_chars}]", " ")
    return array_remove(split(lower(cleaned), " "), "")
