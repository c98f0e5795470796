"""Binary serialization of topic records: big-endian ids and IEEE 754 doubles, and UTF-8 text.

Spark has no cast between a double and its bit pattern, so both conversions use exact arithmetic
on powers of two. This keeps all processing in generated JVM code. Functions that take `bits`
evaluate it several times, so pass a column reference rather than an expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    greatest,
    isnan,
    lit,
    log2,
    lpad,
    octet_length,
    rint,
    shiftleft,
    shiftright,
    substring,
    try_validate_utf8,
    unhex,
    when,
)

# Bit layout of an IEEE 754 double.
_FRACTION_BITS = 52
_EXPONENT_MASK = 0x7FF
_LOWEST_EXPONENT = -1022
_SIGN_BIT = -(1 << 63)
_INFINITY_BITS = 0x7FF0000000000000
_NAN_BITS = 0x7FF8000000000000


def encode_key(key: Column) -> Column:
    """Encode an id in two's complement: 4 bytes if it fits a signed 32-bit integer, else 8."""
    long_bytes = _long_to_bytes(key.cast("long"))
    return when(
        key.between(-(1 << 31), (1 << 31) - 1), substring(long_bytes, 5, 4)
    ).otherwise(long_bytes)


def decode_key(key: Column) -> Column:
    """Decode a 4- or 8-byte key to an id, returning null for any other length."""
    int32_id = shiftright(bytes_to_long(concat(key, lit(bytes(4)))), 32)
    return coalesce(int32_id, bytes_to_long(key))


def encode_double(value: Column) -> Column:
    """Encode a double as 8 bytes, handling subnormals, signed zeros, infinities and NaN."""
    magnitude = F.abs(value)
    # Round to the nearest power of two to absorb log2 error, then floor with one comparison.
    rounded_log2 = coalesce(rint(log2(magnitude)), lit(_LOWEST_EXPONENT))
    floor_log2 = rounded_log2 - (magnitude < F.pow(2.0, rounded_log2)).cast("int")
    exponent = greatest(floor_log2, lit(_LOWEST_EXPONENT))
    significand = (magnitude / F.pow(2.0, exponent - _FRACTION_BITS)).cast("long")
    # The leading 1 bit of a normal significand carries into the exponent field.
    finite_bits = (
        shiftleft((exponent - _LOWEST_EXPONENT).cast("long"), _FRACTION_BITS)
        + significand
    )
    unsigned_bits = when(magnitude == float("inf"), _INFINITY_BITS).otherwise(
        finite_bits
    )
    # The reciprocal is needed to distinguish -0.0 from 0.0.
    sign_bit = when((value < 0) | (F.pow(value, -1.0) < 0), _SIGN_BIT).otherwise(0)
    return _long_to_bytes(
        when(isnan(value), _NAN_BITS).otherwise(unsigned_bits.bitwiseOR(sign_bit))
    )


def bytes_to_long(payload: Column) -> Column:
    """Decode an 8-byte payload to a bigint, returning null for any other length."""
    return when(octet_length(payload) == 8, conv(F.hex(payload), 16, -10).cast("long"))


def is_not_finite(payload: Column) -> Column:
    """Check whether an 8-byte encoded double is NaN or infinite, without decoding it."""
    is_positive_non_finite = (payload >= b"\x7f\xf0") & (payload < b"\x80")
    return is_positive_non_finite | (payload >= b"\xff\xf0")


def bits_to_finite_double(bits: Column) -> Column:
    """Convert a 64-bit pattern to a double, returning null for NaN and infinities."""
    biased_exponent = shiftright(bits, _FRACTION_BITS).bitwiseAND(_EXPONENT_MASK)
    scale = greatest(biased_exponent - 1, lit(0))
    significand = bits.bitwiseAND(~_SIGN_BIT) - shiftleft(scale, _FRACTION_BITS)
    magnitude = significand * F.pow(2.0, scale + (_LOWEST_EXPONENT - _FRACTION_BITS))
    return when(
        biased_exponent < _EXPONENT_MASK, magnitude * shiftright(bits, 63).bitwiseOR(1)
    )


def bits_to_double(bits: Column) -> Column:
    """Convert a 64-bit pattern to a double, including NaN and infinities."""
    non_finite_value = (
        when(bits == _INFINITY_BITS, float("inf"))
        .when(bits == _SIGN_BIT + _INFINITY_BITS, float("-inf"))
        .when(bits.isNotNull(), float("nan"))
    )
    return coalesce(bits_to_finite_double(bits), non_finite_value)


def encode_text(text: Column) -> Column:
    """Encode a string as UTF-8 bytes."""
    return text.cast("binary")


def decode_text(payload: Column) -> Column:
    """Decode UTF-8 bytes to a string, returning null if they are invalid."""
    return try_validate_utf8(payload.cast("string"))


def _long_to_bytes(value: Column) -> Column:
    return unhex(lpad(F.hex(value), 16, "0"))
