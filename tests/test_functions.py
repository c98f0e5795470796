"""Tests for column functions, using synthetic and deliberately malformed values."""

import math
import struct
from datetime import UTC, date, datetime, timedelta
from random import Random

from pyspark.sql.functions import size

from rentlens.functions import ranges, text, wire
from rentlens.functions.arithmetic import correlation, finite_or_null, ieee_divide
from rentlens.functions.utc import in_periods, period_number, utc_date
from tests.support import assert_same_rows, evaluate, make_df


def assert_maps_to_expected(spark, data_type, column_fn, expected):
    assert (
        dict(zip(expected, evaluate(spark, data_type, expected, column_fn))) == expected
    )


def make_bounds(low, high):
    return {"low": low, "high": high}


def test_strict_range_parses_bounds_as_written(spark):
    valid = {
        "100-200": (100, 200),
        "100-200--": (100, 200),
        "+5-9": (5, 9),
        "9-5": (9, 5),
    }
    valid |= {"0-0": (0, 0), "000000000000012-2147483647": (12, 2**31 - 1)}
    assert_maps_to_expected(
        spark,
        "string",
        ranges.strict_range,
        {k: make_bounds(*v) for k, v in valid.items()},
    )
    assert_maps_to_expected(spark, "string", ranges.range_defect, dict.fromkeys(valid))


def test_invalid_ranges_report_first_matching_reason(spark):
    invalid = {
        None: "missing",
        **dict.fromkeys(
            ["", "-", "100", "100-", "1--2", "1-2-3", "1\N{EN DASH}2"], "shape"
        ),
        **dict.fromkeys(
            ["-100", "10.5-20", " 1-2", "1-2\n", "٣-٤", "99999999999-x"], "number"
        ),
        **dict.fromkeys(["2147483648-1", "1-" + "9" * 30], "overflow"),
    }
    assert_maps_to_expected(spark, "string", ranges.range_defect, invalid)
    assert_maps_to_expected(
        spark, "string", ranges.strict_range, dict.fromkeys(invalid)
    )


def test_loose_range_accepts_whitespace_decimals_and_extra_fields(spark):
    expected = {
        " 1 -\t2\n": make_bounds(1, 2),
        "1.5-.5-x": make_bounds(1.5, 0.5),
        "+1e3-2.E+1": make_bounds(1000, 20),
    }
    expected |= dict.fromkeys(
        [None, "7", "7-", "-7-8", "1e-3-2", "NaN-1", "1d-2", "0x1p3-1"]
    )
    assert_maps_to_expected(spark, "string", ranges.loose_range, expected)


def test_is_priced_checks_first_three_characters(spark):
    expected = {
        "0-0": False,
        "0-01500": False,
        None: False,
        "0-100": True,
        "10-0": True,
    }
    assert_maps_to_expected(spark, "string", ranges.is_priced, expected)
    assert_maps_to_expected(
        spark, "string", ranges.known_rent, {"0-100": None, "10-0": 10, "x": None}
    )


def test_sentences_split_on_every_terminator_and_trim_only_ascii_whitespace(spark):
    expected = {
        " Hi!!  Rent is 1.5k,\nok?\t": ["Hi", "Rent is 1", "5k,\nok"],
        ". \x0b.\N{NO-BREAK SPACE}": ["\N{NO-BREAK SPACE}"],
        "?!": [],
        None: None,
    }
    assert_maps_to_expected(spark, "string", text.sentences, expected)


def test_long_sentence_is_not_truncated(spark):
    sentence = "word " * 200_000 + "end"
    assert evaluate(spark, "string", [sentence], text.sentences) == [[sentence]]
    assert evaluate(
        spark, "string", [sentence], lambda col: size(text.ascii_words(col))
    ) == [200_001]


def test_prose_sentences_preserve_punctuation_decimals_and_abbreviations(spark):
    review = 'Mr. Lee charges 1.5k on Oak St. for it. "Great!" Really?\n... Yes'
    expected = ["Mr. Lee charges 1.5k on Oak St. for it.", '"Great!"', "Really?", "Yes"]
    assert_maps_to_expected(spark, "string", text.prose_sentences, {review: expected})


def test_tokenisation_and_text_normalisation(spark):
    raw_text = " Don't  CAFÉ\t2b \N{KELVIN SIGN}ind "
    assert_maps_to_expected(
        spark,
        "string",
        text.ascii_words,
        {raw_text: ["don", "t", "caf", "b", "ind"], "": []},
    )
    assert_maps_to_expected(
        spark,
        "string",
        text.unicode_words,
        {raw_text: ["don", "t", "café", "2b", "kind"]},
    )
    expected = {
        raw_text: "don't cafÉ 2b \N{KELVIN SIGN}ind",
        " OAK\n St ": "oak st",
        None: None,
    }
    assert_maps_to_expected(spark, "string", text.normalised, expected)


def test_keys_encode_as_four_bytes_within_int32_range(spark):
    int32_keys = [0, 1, -1, 2**31 - 1, -(2**31)]
    int64_keys = [2**31, -(2**31) - 1, 2**63 - 1, -(2**63)]
    encoded = [struct.pack(">i", key) for key in int32_keys] + [
        struct.pack(">q", key) for key in int64_keys
    ]
    assert (
        evaluate(spark, "bigint", int32_keys + int64_keys, wire.encode_key) == encoded
    )
    assert (
        evaluate(spark, "binary", encoded, wire.decode_key) == int32_keys + int64_keys
    )
    assert (
        evaluate(spark, "binary", [b"", b"12345", None], wire.decode_key) == [None] * 3
    )


def test_doubles_round_trip_exactly(spark):
    rng = Random(1)
    samples = [struct.unpack(">d", rng.randbytes(8))[0] for _ in range(5000)]
    powers = [math.ldexp(1, exponent) for exponent in range(-1074, 1024)]
    adjacent = [
        math.nextafter(power, toward) for power in powers for toward in (0, math.inf)
    ]
    special = [0.0, -0.0, math.inf, -math.inf, math.nan, 1.7976931348623157e308]
    values = (
        [value for value in samples if not math.isnan(value)]
        + powers
        + adjacent
        + special
    )
    encoded = [struct.pack(">d", value) for value in values]
    assert evaluate(spark, "double", values, wire.encode_double) == encoded
    decoded = evaluate(
        spark,
        "binary",
        encoded,
        lambda col: wire.bits_to_double(wire.bytes_to_long(col)),
    )
    assert [struct.pack(">d", value) for value in decoded] == encoded
    not_finite = [not math.isfinite(value) for value in values]
    assert evaluate(spark, "binary", encoded, wire.is_not_finite) == not_finite


def test_invalid_payloads_decode_to_null(spark):
    def decode_finite_double(payload):
        return wire.bits_to_finite_double(wire.bytes_to_long(payload))

    invalid_payloads = [
        None,
        b"",
        bytes(7),
        bytes(9),
        struct.pack(">d", math.inf),
        b"\xff" * 8,
    ]
    assert_maps_to_expected(
        spark, "binary", decode_finite_double, dict.fromkeys(invalid_payloads)
    )
    expected_texts = {"é".encode(): "é", b"": "", b"\xc3": None, b"\xed\xa0\x80": None}
    assert_maps_to_expected(spark, "binary", wire.decode_text, expected_texts)


def test_division_by_zero_follows_ieee_754(spark):
    cases = [
        (6, 3, 2.0),
        (5, 0, math.inf),
        (-5, 0, -math.inf),
        (0, 0, math.nan),
        (None, 0, None),
    ]
    df = make_df(spark, "a bigint, b bigint", (case[:2] for case in cases))
    assert_same_rows(df.select("a", "b", ieee_divide(df.a, df.b)), cases)
    actual = evaluate(
        spark, "double", [1.5, math.inf, -math.inf, math.nan], finite_or_null
    )
    assert actual == [1.5, None, None, None]


def test_correlation_with_constant_column_is_null(spark):
    df = make_df(
        spark, "x double, y double, same double", [(n, -2 * n, 0.1) for n in range(7)]
    )
    correlations_df = df.agg(correlation(df.x, df.y), correlation(df.x, df.same))
    assert_same_rows(correlations_df, [(-1.0, None)])


def test_dates_and_periods_use_utc(spark):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    tick = timedelta.resolution
    hour = timedelta(hours=1)
    timestamps = [
        epoch - tick,
        epoch,
        epoch + hour - tick,
        epoch + hour,
        epoch + 2 * hour,
    ]

    def apply_to_timestamps(column_fn):
        return evaluate(spark, "timestamp", timestamps, column_fn)

    assert apply_to_timestamps(lambda col: period_number(col, hour)) == [-1, 0, 0, 1, 2]
    assert apply_to_timestamps(lambda col: in_periods(col, hour, 0, 1)) == [
        False,
        True,
        True,
        True,
        False,
    ]
    assert apply_to_timestamps(utc_date)[:2] == [date(1969, 12, 31), date(1970, 1, 1)]
