"""Tests that line deduplication keeps only the first occurrence of a repeated line sequence."""

import re
from random import Random

from rentlens.llm.line_dedup import remove_repeated_lines
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, get_physical_plan


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines = [] if text is None else text.split("\n")
        non_blank, removed = [
            i for i, line in enumerate(lines) if line.strip(" \t\r")
        ], set()
        for window in zip(non_blank, non_blank[1:], non_blank[2:], strict=False):
            content = tuple(lines[i].strip(" \t\r") for i in window)
            if content in seen:
                removed.update(range(window[0], window[2] + 1))
            seen.add(content)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        result.append((doc_id, text and cleaned_text, len(lines), len(removed)))
    return result


def test_random_lines_match_sequential_reference(large):
    rng = Random(1)
    lines = [*"abcdefg", " a", "b\r", "", "  "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(150)]
    texts += [f"own {i}\nhot\npassage\nof\nlines" for i in range(100)]
    texts += EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    cleaned_df = remove_repeated_lines(documents(large, rows))
    assert_same_rows(cleaned_df, reference_line_dedup(rows))
    assert not re.search("Python|Pandas|Arrow(Eval|Map)", get_physical_plan(cleaned_df))


def test_merges_overlapping_windows_and_keeps_rows_with_null_or_duplicate_ids(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\n\nb\nc\nd\n\ny"),
        (3, "a\nb\nc"),
        (3, "p\nq\nr"),
    ]
    cleaned_df = remove_repeated_lines(
        documents(spark, [*rows, rows[0], (None, "a\nb\nc")])
    )
    expected = [
        (2, "x\n\ny", 8, 5),
        (3, "", 3, 3),
        (3, "p\nq\nr", 3, 0),
        (None, "a\nb\nc", 3, 0),
    ]
    assert_same_rows(cleaned_df, [(*rows[0], 4, 0)] * 2 + expected)


def test_long_document_with_many_removals_takes_linear_time(spark):
    rows = [(1, "\n".join(f"own {i}\na\nb\nc" for i in range(50_000)))]
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows)), reference_line_dedup(rows)
    )
