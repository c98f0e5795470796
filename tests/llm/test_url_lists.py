"""Tests that captures are classified using the URL list entries in effect at fetch time."""

from random import Random

from rentlens.llm.url_lists import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, at, make_df

ENTRIES_SCHEMA = (
    "pattern string, action string, category string, effective_at timestamp"
)
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"


def day(offset: int | None):
    return None if offset is None else at(days=offset)


def make_entries_df(spark, rows):
    dated_rows = [(*entry, "why", day(start), day(end)) for *entry, start, end in rows]
    return with_conflicting_columns(
        make_df(spark, f"{ENTRIES_SCHEMA}, expires_at timestamp", dated_rows)
    )


def classify_captures(spark, captures, entries):
    captures_df = make_df(
        spark,
        CAPTURES_SCHEMA,
        [(page_id, url, day(fetch_day)) for page_id, url, fetch_day in captures],
    )
    flagged_df = flag_blocked_captures(
        with_conflicting_columns(captures_df), make_entries_df(spark, entries)
    )
    return flagged_df.select("page_id", "blocked", "rule")


def test_builds_non_overlapping_validity_intervals(spark):
    entries = [
        ("A.example.", "block", 1, None),
        ("https://a.example/", "remove", 5, None),
        ("a.example", "block", 7, 20),
        ("a.example", "remove", 7, None),
        ("a.example", "allow", 9, 11),
        ("a.example", "allow", 9, 11),
        ("a.example//x/", "block", 3, None),
        ("late.example", "block", 4, 4),
        (None, "block", 1, None),
        ("b.example", None, 1, None),
        ("b.example", "ponder", 1, None),
        ("b.example", "block", None, None),
    ]
    intervals = [("", "block", 1, 5), ("", "block", 7, 9), ("", "allow", 9, 11)]
    intervals += [("/x", "block", 3, None)]
    expected = [
        (f"a.example{path}", action, "why", day(start), day(end))
        for path, action, start, end in intervals
    ]
    assert_same_rows(
        build_validity_intervals(make_entries_df(spark, entries)), expected
    )


def test_interval_host_and_path_edge_cases(spark):
    entries = [("bad.example", "block", 10, 20), ("bad.example/ok", "allow", 0, 15)]
    cases = [
        ("http://bad.example", 9, False, None),
        ("http://bad.example", 10, True, "bad.example"),
        ("http://bad.example", 20, False, None),
        # These are dummy credentials.
        (" HTTPS://me:pw@WWW.Bad.Example.:8080/a?b#c", 12, True, "bad.example"),
        ("bad.example/ok/page", 12, False, "bad.example/ok"),
        ("bad.example/ok/page", 15, True, "bad.example"),
        ("bad.example/okay", 12, True, "bad.example"),
        ("http://notbad.example", 12, False, None),
        ("http://bad.example@good.example/bad.example", 12, False, None),
        (
            "http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000,
            12,
            True,
            "bad.example",
        ),
        ("http://bad.example", None, False, None),
        (None, 12, False, None),
        ("", 12, False, None),
    ]
    cases_with_ids = [*enumerate(cases), (1, cases[1]), (None, cases[1])]
    flagged_df = classify_captures(
        spark, [(page_id, *case[:2]) for page_id, case in cases_with_ids], entries
    )
    assert_same_rows(
        flagged_df, [(page_id, *case[2:]) for page_id, case in cases_with_ids]
    )


def test_skewed_host_with_long_history_matches_reference(large):
    rng = Random(1)
    rules = [
        "hot.example",
        "hot.example/a",
        "hot.example/a/b",
        "m.hot.example",
        "cold.example",
    ]
    entries = [
        (rng.choice(rules), rng.choice(ACTIONS), start, rng.choice([None, start + 4]))
        for start in rng.choices(range(200), k=150)
    ]
    urls = ["hot.example/a/b/c"] * 4 + [
        "m.hot.example/a",
        "hot.example",
        "cold.example/a",
    ]
    captures = [
        (page_id, rng.choice(urls), rng.randrange(210)) for page_id in range(600)
    ]

    def classify_as_of(url: str, fetch_day: int) -> tuple:
        for rule in reversed(rules):
            history = [
                entry for entry in entries if entry[0] == rule and entry[2] <= fetch_day
            ]
            if history and rule in url:
                _, action, _, end = max(
                    history, key=lambda e: (e[2], ACTIONS.index(e[1]), not e[3])
                )
                if action != "remove" and fetch_day < (end or 999):
                    return action == "block", rule
        return False, None

    expected = [
        (page_id, *classify_as_of(url, fetch_day))
        for page_id, url, fetch_day in captures
    ]
    assert_same_rows(classify_captures(large, captures, entries), expected)
