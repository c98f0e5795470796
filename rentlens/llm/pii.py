"""Detects and redacts PII in full texts, in a single pass without a shuffle.

Patterns match email addresses, IPv4 addresses, card numbers and international phone numbers in
their standard formats. A semi-Markov conditional random field (CRF) adds what they miss: obfuscated
addresses, national phone numbers, IPv6, concatenated values, social security numbers, bank
accounts and credentials. The CRF predicts span boundaries and entity types jointly.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, regexp_extract_all, when

from rentlens.llm.corpus import select_texts_with_id, apply_text_udf, sample_texts
from rentlens.llm.pii_examples import Example, generate_examples
from rentlens.llm.pii_features import CUE_PATTERN, Tokens
from rentlens.llm.pii_patterns import KINDS, Span, find_pattern_spans
from rentlens.llm.semi_crf import TrainingBatch, Segments, SemiCrf
from rentlens.llm.words import sanitize_utf8

CONTEXT_DOCUMENTS = 500
SYNTHETIC_EXAMPLES = 3000

_CONTEXT_WORDS_PER_DOCUMENT = 20
_EXAMPLES_PER_BATCH = 50
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {"kind": "string", "start": "int64", "end": "int64", "by_pattern": "bool"}
    )
)


@dataclass(frozen=True)
class PiiTagger:
    """Tags PII using patterns and a trained CRF, whose size is fixed at a few megabytes."""

    field: SemiCrf

    @classmethod
    def fit(cls, examples: Iterable[Example]) -> "PiiTagger":
        """Fit the CRF on short passages with labeled spans. Examples should already be shuffled.

        A passage is skipped if any of its spans is not a candidate generated by `pii_features`.
        """
        examples = list(examples)
        starts = range(0, len(examples), _EXAMPLES_PER_BATCH)
        batches = (
            _build_training_batch(examples[start : start + _EXAMPLES_PER_BATCH])
            for start in starts
        )
        return cls(SemiCrf.fit([batch for batch in batches if batch], len(KINDS)))

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        context_documents: int = CONTEXT_DOCUMENTS,
        examples: int = SYNTHETIC_EXAMPLES,
    ) -> "PiiTagger":
        """Train without annotations, on `examples` synthetic passages built from words in `docs`.

        Words are sampled from at most `context_documents` documents. If the corpus is empty,
        random letters are used instead.
        """
        sample = sample_texts(
            docs, select_texts_with_id(docs).select("doc_id"), context_documents
        )
        tokens = regexp_extract_all("text", lit(r"(?<!\S)\p{L}{1,30}[.,]?(?!\S)"), 0)
        contexts = sample.dropna().select(
            "doc_id", F.slice(tokens, 1, _CONTEXT_WORDS_PER_DOCUMENT)
        )
        words = [word for _, context in sorted(contexts.collect()) for word in context]
        return cls.fit(generate_examples(words, examples))

    def spans(self, text: Column | str = "text") -> Column:
        """Return an array of (`kind`, `start`, `end`, `by_pattern`), sorted by start, then kind.

        Offsets are in code points, and `end` is exclusive. All pattern matches are included, even
        if different kinds overlap; the CRF adds spans that overlap no match. Null text has no spans.
        """
        return apply_text_udf(
            lambda texts: pa.array(self.find(texts), _ARROW_SPANS_TYPE),
            _SPANS_SCHEMA,
            text,
        )

    def redacted(self, text: Column | str = "text") -> Column:
        """Replace each PII span with a placeholder such as ``[EMAIL]``, preserving nulls."""

        def redact(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(_redact, sanitize_utf8(texts).to_pylist(), self.find(texts))
            )

        return when(isnotnull(text), apply_text_udf(redact, "string", text))

    def find(self, texts: pa.Array) -> list[list[tuple]]:
        """Compute `spans` for an in-memory Arrow array of texts."""
        texts = sanitize_utf8(texts).fill_null("")
        spans = [[] for _ in range(len(texts))]
        # Prefiltering is safe: every pattern match and CRF candidate contains a CUE_PATTERN match.
        rows = np.flatnonzero(pc.match_substring_regex(texts, CUE_PATTERN))
        filtered = texts.take(rows).to_pylist()
        for row, text, crf_spans in zip(
            rows, filtered, self.segment(filtered), strict=True
        ):
            spans[row] = _merge_spans(find_pattern_spans(text), crf_spans, len(text))
        return spans

    def segment(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans of each text using only the CRF."""
        tokens, spans = Tokens(texts), [[] for _ in texts]
        for first, end, kind in self.field.decode(tokens.candidates()):
            row = np.searchsorted(tokens.text_start, tokens.start[first], "right") - 1
            offsets = (
                np.array([tokens.start[first], tokens.end[end - 1]])
                - tokens.text_start[row]
            )
            spans[row].append(Span(KINDS[kind], *offsets.tolist()))
        return spans


def _build_training_batch(examples: Sequence[Example]) -> TrainingBatch | None:
    tokens = Tokens([text for text, _ in examples])
    chunks = [(chunk.first, chunk.end, chunk.features) for chunk in tokens.candidates()]
    if not chunks:
        return None
    first, end, features = (
        np.concatenate(column, axis=-1) for column in zip(*chunks, strict=True)
    )
    starts = tokens.start[first]
    ends = tokens.end[end - 1]
    labels = np.full(len(first), -1)
    is_trainable = np.ones(len(examples), bool)
    for row, (_, spans) in enumerate(examples):
        for span in spans:
            offset = tokens.text_start[row]
            is_match = (starts == offset + span.start) & (ends == offset + span.end)
            labels[is_match] = KINDS.index(span.kind)
            is_trainable[row] &= is_match.any()
    seq_ids = np.searchsorted(tokens.text_start, starts, "right") - 1
    seq_start = np.searchsorted(tokens.start, tokens.text_start)[seq_ids]
    mask = is_trainable[seq_ids]
    candidates = Segments(
        (first - seq_start)[mask], (end - seq_start)[mask], features[:, mask]
    )
    return (
        TrainingBatch(candidates, seq_ids[mask], labels[mask]) if mask.any() else None
    )


def _merge_spans(
    pattern_spans: list[Span], crf_spans: list[Span], length: int
) -> list[tuple]:
    is_covered = np.zeros(length, bool)
    for span in pattern_spans:
        is_covered[span.start : span.end] = True
    spans = [(*span, True) for span in pattern_spans]
    spans += [
        (*span, False)
        for span in crf_spans
        if not is_covered[span.start : span.end].any()
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _redact(text: str, spans: list[tuple]) -> str:
    """Replace spans with placeholders; overlapping spans merge and use the first span's kind."""
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
