"""Tests for PII detection with regex patterns and a semi-Markov CRF. All PII here is synthetic."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rentlens.llm.pii import PiiTagger
from rentlens.llm.pii_examples import generate_examples
from rentlens.llm.pii_patterns import luhn_remainder, find_pattern_spans
from rentlens.llm.semi_crf import Segments, SemiCrf
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tagger():
    return PiiTagger.fit(
        generate_examples(generate_text(Random(1), 5000).split(), 3000)
    )


def reference_matches(text: str) -> list[tuple]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and not luhn_remainder(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    candidates = (
        (kind, m, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


def segmentations(start: int, num_tokens: int):
    if start == num_tokens:
        yield ()
        return
    yield from segmentations(start + 1, num_tokens)
    for end in range(start + 1, min(start + 3, num_tokens) + 1):
        for rest in segmentations(end, num_tokens):
            yield from (((start, end, kind), *rest) for kind in (0, 1))


def test_linear_time_patterns_match_reference_regexes():
    fragments = [
        *"a_@.. -+(",
        "b.c",
        "1",
        "+4",
        "0255",
        "256",
        "1.2",
        "3.",
        "4111",
        "1111 1111",
        "é",
    ]
    rng, kinds = Random(2), set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=14))
        assert find_pattern_spans(text) == reference_matches(text), text
        kinds.update(span.kind for span in find_pattern_spans(text))
    assert len(kinds) == 4
    assert (luhn_remainder("4111111111111111"), luhn_remainder("378282246310006")) == (
        0,
        1,
    )


@pytest.mark.parametrize("seed", range(20))
def test_crf_inference_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (start, end)
        for start in range(5)
        for end in range(start + 1, min(start + 3, 5) + 1)
    ]
    crf = SemiCrf(rng.normal(-1, 1.5, (len(spans), 2)), rng.normal(0, 1, (2, 2)))
    candidates = Segments(*np.array(spans).T, np.arange(len(spans))[None])
    paths = list(segmentations(0, 5))
    span_counts = np.zeros((len(paths), len(spans), 2))
    transition_counts = np.zeros((len(paths), 2, 2))
    for path_index, path in enumerate(paths):
        for i, (start, end, kind) in enumerate(path):
            span_counts[path_index, spans.index((start, end)), kind] = 1
            if i and path[i - 1][1] == start:
                transition_counts[path_index, path[i - 1][2], kind] += 1
    path_weights = np.exp(
        np.tensordot(span_counts, crf.weights)
        + np.tensordot(transition_counts, crf.transitions)
    )

    assert crf.decode([candidates]) == list(paths[path_weights.argmax()])
    marginals, transitions = crf.expectations(candidates, np.zeros(len(spans), int))
    assert marginals == pytest.approx(
        np.average(span_counts, axis=0, weights=path_weights)
    )
    assert transitions == pytest.approx(
        np.average(transition_counts, axis=0, weights=path_weights)
    )


def test_crf_has_high_exact_match_precision_and_recall_on_held_out_spans(tagger):
    texts, true_spans = zip(
        *generate_examples(generate_text(Random(3), 900).split(), 600, seed=4),
        strict=True,
    )
    predicted_spans = tagger.segment(texts)
    true_positives = sum(
        len(set(pred) & set(true))
        for pred, true in zip(predicted_spans, true_spans, strict=True)
    )
    assert true_positives > 0.95 * sum(map(len, true_spans))
    assert true_positives > 0.95 * sum(map(len, predicted_spans))


@pytest.mark.parametrize(
    "kind, value",
    [
        ("email", "jane [at] mailhost [dot] org"),
        ("email", "jane dot roe at mailhost dot com"),
        ("phone", "(415) 555-0132"),
        ("card", "4111.1111.1111.1111"),
        ("ip", "2001:0db8:85a3:08d3:1319:8a2e:0370:7344"),
        ("ssn", "078-05-1120"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
    ],
)
def test_crf_detects_pii_missed_by_patterns(tagger, kind, value):
    spans = tagger.find(pa.array([f"Please use {value} from now on."]))
    assert spans == [[(kind, 11, 11 + len(value), False)]]


def test_adjacent_values_get_separate_spans(tagger):
    spans = tagger.find(pa.array(["so +1 (415) 555-0132 10.20.30.40 then"]))
    assert spans == [[("phone", 3, 20, False), ("ip", 21, 32, True)]]


def test_ignores_non_pii_numbers(tagger):
    text = "On 2021-03-04 at 10:30 we paid $1,299.50 for version 3.2.1 (order 4111111111111112)."
    assert tagger.find(pa.array([text, "Licensed under CC BY-NC 4.0."])) == [[], []]


def test_redacts_full_text_using_code_point_offsets(spark, tagger):
    long_text = "7" * 100_000 + " " + "a" * 100_000 + " 1, 2" * 5000
    cases = {text: text for text in EDGE_CASE_TEXTS} | {
        "😀 é jo@mail.example, or 10.0.0.1": "😀 é [EMAIL], or [IP]",
        "see 1.2.3.4@mail.example now": "see [EMAIL] now",
        "use password=9f8e7d6c5b4a39 here": "use password=[SECRET] here",
        f"{long_text} end jo@mail.example": f"{long_text} end [EMAIL]",
    }
    rows = [*enumerate(cases), (0, None), (None, "one")]
    redacted_df = documents(spark, rows).select("doc_id", tagger.redacted())
    assert_same_rows(redacted_df, [(doc_id, cases[text]) for doc_id, text in rows])
