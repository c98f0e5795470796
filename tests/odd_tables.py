"""Small edge-case input tables, skewed so that about a third of the rows belong to property 1.

All names, texts and corrupted bytes are synthetic test data.
"""

import math
import struct
from random import Random

from rentlens.plans.topics import ALL_TOPICS, TEXT_TOPICS
from tests.support import at

LARGE_ID = 2**33 + 7
LISTED_IDS = [*range(1, 71), -4, LARGE_ID]
ZIPS = [75080, 75080, 75080, 75252, 75074, 75093, 75082, 75999, 10001, 0, -3, None]
EDGE_CASE_RANGES = [
    *(
        "0-0",
        "0-05",
        "0-100",
        "10-0",
        "900",
        "900-",
        "-900",
        "900-1200-",
        "900--1200",
        "1-2-3",
    ),
    *(
        "",
        "-",
        " 900 - 1200 ",
        "$900-$1200",
        "10.5-20",
        "+5-9",
        "1e3-2E3",
        ".5-1.",
        "900-1200\n",
    ),
    *(
        "2147483647-1",
        "2147483648-1",
        "000000000000012-13",
        "900\N{EN DASH}1200",
        "٣-٤",
        None,
    ),
]
NAMES = [
    "Oak Court",
    "OAK  court ",
    "Élan Lofts",
    "élan lofts",
    "No 21",
    "oak oak",
    "",
    " ",
    None,
]
TEXTS = [
    "Great pool! Bad parking... The fitness center is great, great, great.",
    "AWFUL awful bad. pool pool?\nNot great",
    "Rent is 1.5k at St. Mary's;\N{NO-BREAK SPACE}quiet \N{GRINNING FACE} <b>Fitness-Center</b>",
    "\N{KELVIN SIGN}ind kind. \x0b\t. \N{NO-BREAK SPACE}.",
    "the staff was kind. " * 40,
    *("?!.", " ", "", None),
]

_random = Random(11)
_pick = _random.choice


def _random_property_id() -> int | None:
    return _pick([1, _pick(LISTED_IDS), _pick([*LISTED_IDS, 900, 901, None, None])])


def _random_price_range() -> str | None:
    min_price = _pick([700, 950, 1000, 1000, 1050, 1400, 12000])
    return (
        _pick(EDGE_CASE_RANGES)
        if _random.random() < 0.3
        else f"{min_price}-{min_price + _pick([0, 300])}"
    )


def _random_details() -> tuple:
    address = _pick([f"{_random.randint(1, 40)} Oak St", _pick(NAMES)])
    return (
        _pick([*NAMES, *(f"Villa {n}" for n in range(20))]),
        address,
        _pick(ZIPS),
        _random_price_range(),
    )


def _with_duplicates(rows: list[tuple]) -> list[tuple]:
    all_rows = rows + _random.sample(rows, len(rows) // 10)
    return _random.sample(all_rows, len(all_rows))


def _random_payload(topic: str) -> bytes | None:
    if _random.random() < 0.12:
        inf_bytes = struct.pack(">d", math.inf)
        nan_bytes = struct.pack(">d", math.nan)
        return _pick([None, b"", b"\xff\xfe", b"123456789", inf_bytes, nan_bytes])
    if topic == "zip":
        return _pick([b"75080", b"75080", b"75252", b"075080", b"all right"])
    if topic in TEXT_TOPICS:
        return _pick(NAMES[:-1]).encode()
    prices = [0, -5, 799.5, 800, 1000, 1000.25, 1800, 9000]
    scores = [-1, 0, 2.5, 5, 7, 7, 8.125]
    return struct.pack(">d", _pick(prices if topic.endswith("price") else scores))


def _random_record(offset: int, topic: str) -> tuple:
    sent_at = at(
        days=_pick([0, 1, 29, 30, 45]), seconds=_pick([0, 0, 60, 61, 660, 4260, 7861])
    )
    return offset, topic, _random_property_id(), _random_payload(topic), sent_at


def _random_review(review_id: int) -> tuple:
    posted_at = _pick([None, *(at(days=_random.randint(-500, 8)) for _ in range(9))])
    rating = _pick([1, 2, 3, 4, 5, 5, 0, 9, None])
    author = _pick([7, 7, None, *range(4)])
    return (
        review_id,
        _random_property_id(),
        _pick(TEXTS),
        rating,
        author,
        posted_at,
        at(days=9),
    )


def _random_visit(crawl_id: int) -> tuple:
    is_removed = crawl_id % 7 == 0
    return (
        crawl_id,
        _random_property_id() or 902,
        at(days=_random.randint(-9, 9)),
        is_removed,
        *_random_details(),
    )


def _random_search(search_id: int) -> tuple:
    zips = _pick([None, [], [None], [75080], [75080, 75080, None, 75252], [1]])
    budget = (_pick([None, None, -1, 0, 800, 1000, 1001, 2**31 - 1]) for _ in range(2))
    sort_by = _pick(
        ["amenity", "expense", "reviewscore", "schoolscore", "Amenity", None]
    )
    keywords = _pick([*NAMES, "st OAK", "oak nowhere"])
    return search_id, zips, *budget, sort_by, _pick([None, None, 5.0, 7.0]), keywords


EDGE_CASE_TABLES = {
    "rental_property": [(1, "Oak Court", "1 Oak St", 75080, "900-1200")]
    + [(property_id, *_random_details()) for property_id in LISTED_IDS[1:]],
    "property_amenity_map": _with_duplicates(
        [
            (
                _pick([*range(1, 7)] * 6 + [*range(7, 14), 99, None]),
                _random_property_id(),
            )
            for _ in range(1200)
        ]
    ),
    "amenity_catalog": [
        (amenity_id, name, None)
        for amenity_id, name in enumerate(
            [
                "Pool",
                "POOL ",
                "fitness center",
                "Fitness",
                "pool pool",
                "center is",
                "--",
                None,
            ],
            1,
        )
    ],
    "expenses": _with_duplicates(
        [
            (
                _random_price_range(),
                _random_property_id(),
                _pick(["pet", " Pet ", "água", "", None]),
            )
            for _ in range(200)
        ]
    ),
    "review": [_random_review(review_id) for review_id in range(1, 900, 3)],
    "school": [
        (
            school_id,
            _pick(NAMES),
            _pick([None, 0, 200, 350, 900]),
            _pick([None, 0, 4, 9, 9, 11]),
        )
        for school_id in range(1, 41)
    ],
    "property_school": _with_duplicates(
        [(_pick([1, None, 77, *range(2, 12)]), 1) for _ in range(40)]
        + [(_random.randint(1, 41), _pick([*LISTED_IDS, None, 900])) for _ in range(80)]
    ),
    "property_crawl": _with_duplicates(
        [_random_visit(crawl_id) for crawl_id in range(2, 600, 2)]
    ),
    "topic_log": _with_duplicates(
        [
            _random_record(offset, topic)
            for topic in (*ALL_TOPICS, "Zip")
            for offset in range(0, 450, 3)
        ]
    ),
    "saved_search": [_random_search(search_id) for search_id in range(120)],
    "sentiment_word": [
        ("great", 2),
        ("kind", 1),
        ("quiet", 1),
        ("bad", -1),
        ("awful", -2),
    ],
    "labelled_sentence": [
        (n, _pick(TEXTS), _pick([0, 2, 4, 7, None])) for n in range(60)
    ],
}
