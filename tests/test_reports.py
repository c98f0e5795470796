"""Test report edge cases against hand-computed results."""

import math
import struct
from datetime import date

import pytest

from rentlens.jobs.retirement import ARCHIVED_TABLES, retire_listings
from rentlens.queries import catalog
from rentlens.sinks.tables import Table
from rentlens.sinks.topics import FolderSink
from rentlens.sources.tables import FolderSources
from tests.support import assert_same_rows, at, collect_sorted_rows, write_tables
from tests.test_publishing import SimulatedCrash, CrashingSink


def log(*records):
    """Build topic log rows with sequential offsets from (topic, property, value, day sent)."""

    def encode_payload(value):
        return (
            value.encode()
            if isinstance(value, str)
            else value and struct.pack(">d", value)
        )

    numbered = enumerate(records)
    return [
        (offset, topic, key, encode_payload(value), at(days=day))
        for offset, (topic, key, value, day) in numbered
    ]


def make_listing(property_id, rent=0, name=None, address=None, zip_code=75080):
    return property_id, name, address, zip_code, f"{rent}-{rent}"


def review(review_id, property_id, rating, day, content=None):
    return (
        review_id,
        property_id,
        content,
        rating,
        None,
        None if day is None else at(days=day),
        None,
    )


def visit(crawl_id, property_id, day, rent):
    return (
        crawl_id,
        property_id,
        at(days=day),
        rent is None,
        None,
        None,
        None,
        rent and f"{rent}-{rent}",
    )


OFFER_LOG = log(
    *(
        ("minprice", key, price, 0)
        for key, price in {1: 900, 2: 1000, 3: 1100, 4: -5}.items()
    ),
    *(("zip", key, zip_code, 0) for key, zip_code in {1: "7", 2: "07", 4: "7"}.items()),
    *(("amenity", key, score, 0) for key, score in {1: 2, 2: 3, 3: 3, 4: 9}.items()),
    ("expense", 1, math.inf, 0),
)
SAVED_SEARCHES = [
    (1, [7, 7, None], 900, 1000, "amenity", None, None),
    (2, [], None, None, "amenity", 3.0, None),
    (3, [None], None, None, "amenity", None, None),
    (4, None, 1000, 900, "amenity", None, None),
    (5, None, None, 900, "expense", None, None),
]
KEYWORDS = ["oak", "ÉLM", "?", "a b"]
CASES = {
    "saved_search_counts": (
        {"topic_log": OFFER_LOG, "saved_search": SAVED_SEARCHES},
        [(1, 1, 900.0, 900.0), (2, 3, 900.0, 1000.0), (5, 1, 900.0, 900.0)]
        + [(3, 0, None, None), (4, 0, None, None)],
    ),
    "saved_search_results": (
        {"topic_log": OFFER_LOG, "saved_search": SAVED_SEARCHES},
        [(1, 1, 1, 2.0, 900.0), (2, 1, 2, 3.0, 1000.0), (2, 2, 3, 3.0, 1100.0)],
    ),
    "top_properties": (
        {"topic_log": OFFER_LOG},
        [("amenity", 1, 4, 9.0, None, "7"), ("amenity", 2, 2, 3.0, None, "07")]
        + [("amenity", 3, 3, 3.0, None, None), ("amenity", 4, 1, 2.0, None, "7")],
    ),
    "rank_in_zip": (
        {"topic_log": OFFER_LOG},
        [("amenity", 4, "7", 9.0, 1, 2, 0.5), ("amenity", 1, "7", 2.0, 2, 2, 0.0)]
        + [("amenity", 2, "07", 3.0, 1, 1, 0.0)],
    ),
    "keyword_search": (
        {
            "rental_property": [
                make_listing(1, 0, "Oak-OAK", "élm"),
                make_listing(2, 0, "oak a elm"),
            ]
            + [make_listing(3)],
            "saved_search": [
                (n, *[None] * 5, keywords) for n, keywords in enumerate(KEYWORDS)
            ],
        },
        [(0, 1, 1, math.log(1.6) * 4.4 / 3.65), (0, 2, 2, math.log(1.6) * 2.2 / 2.65)]
        + [(1, 1, 1, math.log(8 / 3) * 2.2 / 2.65)],
    ),
    "score_trend": (
        {
            "topic_log": log(
                *(
                    ("amenity", *record)
                    for record in [(1, 9, 1), (1, 2, 0), (2, 4, 1), (1, None, 5)]
                )
            )
        },
        [
            ("amenity", date(2024, 9, 1), 1, 1, 2.0),
            ("amenity", date(2024, 9, 2), 2, 2, 3.0),
        ]
        + [("amenity", date(2024, 9, 6), 1, 1, 4.0)],
    ),
    "incomplete_publications": (
        {
            "topic_log": log(
                ("name", 1, "a", 0), ("zip", 1, None, 1 / 144), ("name", 1, "a", 1)
            )
        },
        [(1, at(), 2, "address,maxprice,minprice")]
        + [(1, at(days=1), 1, "address,maxprice,minprice,zip")],
    ),
    "rent_at_review": (
        {
            "review": [
                review(n, 1, 3, day) for n, day in enumerate([0, 1, 4, 5, None])
            ],
            "property_crawl": [
                visit(1, 1, 1, 800),
                visit(2, 1, 1, 900),
                visit(3, 1, 5, None),
            ],
        },
        [
            (0, 1, 3, None, None),
            (1, 1, 3, 2, 900),
            (2, 1, 3, 2, 900),
            (3, 1, 3, 3, None),
        ]
        + [(4, 1, 3, None, None)],
    ),
    "rent_outliers": (
        {
            "rental_property": [
                make_listing(*args)
                for args in enumerate([29, 80, 90, 100, 110, 120, 170])
            ]
        },
        [(0, 75080, 29, 100.0, 20.0, "low")],
    ),
    "review_trend": (
        {
            "rental_property": [make_listing(1)],
            "review": [review(1, 1, 1, 0), review(2, 1, 3, 364), review(3, 1, 5, 365)]
            + [review(4, 1, 6, 365), review(5, 2, 5, 0)],
        },
        [(1, date(2024, 9, 1), 1, 1.0, 1, 1.0), (1, date(2025, 8, 1), 1, 3.0, 2, 2.0)]
        + [(1, date(2025, 9, 1), 1, 5.0, 2, 4.0)],
    ),
    "school_zones": (
        {
            "rental_property": [make_listing(key) for key in (1, 2, 3)],
            "school": [(1, None, None, None), (2, None, None, 4), (3, None, None, 7)]
            + [(4, None, None, None)],
            "property_school": [
                (4, 1),
                (3, 1),
                (3, 2),
                (3, 2),
                (2, 2),
                (1, 3),
                (1, 9),
                (2, 9),
            ],
        },
        [(1, 2, 2, 3, 5.5), (2, 2, 2, 3, 5.5), (3, 1, 1, 1, None)],
    ),
    "duplicate_listing_groups": (
        {
            "rental_property": [
                make_listing(1, 0, "Oak  Hill", ""),
                make_listing(2, 0, " oak hill", "1 Elm"),
            ]
            + [make_listing(3, 0, None, "1 ELM"), make_listing(4, 0, "1 elm", "")]
        },
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)],
    ),
    "ranking_backtest": (
        {
            "rental_property": [make_listing(key) for key in (1, 2, 3, 4)],
            "topic_log": log(
                *(
                    ("amenity", key, score, 0)
                    for key, score in {1: 1, 2: 2, 3: 2, 4: 3}.items()
                ),
                ("amenity", 1, 9, 91),
            ),
            "review": [
                review(key, key, rating, 91)
                for key, rating in enumerate([2, 3, 4, 2], 1)
            ]
            + [review(5, 1, 5, 90)],
        },
        [("amenity", 75080, 4, 5, 2, 1, 0.5)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_computed_results(spark, tmp_path, concurrently, name):
    def check(name):
        tables, expected = CASES[name]
        assert_same_rows(
            catalog()[name](spark, write_tables(tmp_path / name, tables)), expected
        )

    concurrently(check)


def test_source_audit_applies_rules_independently(spark, tmp_path):
    tables = {
        "rental_property": [(1, None, None, None, "0-0x"), (2, None, None, 7, "9-1")],
        "expenses": [(None, None, None)] * 2,
        "review": [review(1, 1, 0, 0), review(2, 1, 0, 0)],
    }
    report = collect_sorted_rows(
        catalog()["source_audit"](spark, write_tables(tmp_path, tables))
    )
    rules = ("null_zip", "unpriced", "bad_range", "reversed_range")
    expected = {("rental_property", rule): 1 for rule in rules}
    expected |= {("expenses", "orphan"): 2, ("expenses", "bad_range"): 2}
    expected |= {("expenses", "repeated"): 1, ("review", "repeated"): 1}
    expected |= {("review", "bad_rating"): 2}
    assert len(report) == 17
    assert {row[:2]: row[3] for row in report if row[3]} == expected


def test_screening_quarantines_duplicates_and_mid_burst_reviews(spark, tmp_path):
    reviews = [
        review(review_id, 1, 5, day)
        for review_id, day in enumerate([0, 14, 28, 104, 14])
    ]
    reviews += [review(5, 1, 4, 14), review(6, None, 5, 14)]
    data_dir = write_tables(tmp_path / "data", {"review": reviews})
    output_dir = str(tmp_path / "out")
    expected = [
        (0, 1, "kept", None, 2, 3),
        (1, 1, "burst", None, 3, 4),
        (2, 1, "kept", None, 2, 4),
    ]
    expected += [(3, 1, "kept", None, 1, 3), (4, 1, "copy", 1, None, None)]
    expected += [(5, 1, "kept", None, None, None), (6, None, "kept", None, None, None)]
    assert_same_rows(
        catalog()["review_screening"](spark, data_dir, output_dir), expected
    )
    assert_same_rows(
        Table(spark, f"{output_dir}/kept").read(), [reviews[n] for n in (0, 2, 3, 5, 6)]
    )
    quarantined = [(*reviews[1], "burst"), (*reviews[4], "copy")]
    assert_same_rows(Table(spark, f"{output_dir}/quarantine").read(), quarantined)


def test_interrupted_retirement_resumes_without_data_loss_or_duplicates(
    spark, tmp_path
):
    tables = {
        "property_crawl": [visit(1, 1, 2, None), visit(2, 1, 1, 900)]
        + [visit(3, 2, 1, None), visit(4, 2, 1, 900), visit(5, 3, 0, None)],
        "rental_property": [make_listing(1), make_listing(2)],
        "expenses": [("1-2", 1, None), ("1-2", 1, None), ("1-2", None, None)],
        "topic_log": log(
            ("name", 1, "a", 0),
            ("zip", 1, "7", 0),
            ("zip", 1, None, 0),
            ("stray", 1, "a", 0),
        ),
    }
    sources = FolderSources(spark, write_tables(tmp_path / "data", tables))
    sink = FolderSink(spark, tmp_path / "topics")
    with pytest.raises(SimulatedCrash):
        retire_listings(sources, CrashingSink(sink, "retirement"), str(tmp_path))
    expected = [(1, at(days=2), 1, 0, 2, 0, 0, 1), (3, at(), 0, 0, 0, 0, 0, 0)]
    assert_same_rows(retire_listings(sources, sink, str(tmp_path)), expected)
    assert collect_sorted_rows(sink.read_encoded()) == [
        ("name", struct.pack(">i", 1), None, None)
    ]
    for name in ARCHIVED_TABLES:
        retained, archived = (
            Table(spark, tmp_path / subdir / name) for subdir in ("kept", "archive")
        )
        assert_same_rows(retained.read().union(archived.read()), tables.get(name, []))
