"""Reading and writing big-endian fields, base64 and UTF-8 inside binary columns.

All helpers return Catalyst expressions, so they stay inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uint_at(data, offset: int, width: int) -> Column:
    """Unsigned big-endian integer of ``width`` bytes at zero-based ``offset``.

    Null when the binary is null or too short to hold the field.
    """
    data = _col(data)
    value = F.conv(F.hex(F.substring(data, offset + 1, width)), 16, 10).cast("bigint")
    return F.when(F.length(data) >= offset + width, value)


def tail_from(data, offset: int) -> Column:
    """Bytes from zero-based ``offset`` to the end; empty when the data is shorter."""
    data = _col(data)
    return F.when(
        F.length(data) > offset, F.substring(data, offset + 1, 2147483647)
    ).when(data.isNotNull(), F.lit(bytearray()))


def float32_from_bits(bits) -> Column:
    """IEEE-754 single precision value of a 32-bit pattern, exact as a double.

    NaN and both infinities are kept.  Subnormal numbers use the 2**-149 scale.
    """
    bits = _col(bits)
    sign = F.when(F.shiftright(bits, 31) == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    exponent = F.shiftright(bits, 23).bitwiseAND(0xFF)
    mantissa = bits.bitwiseAND(0x7FFFFF)
    return (
        F.when(bits.isNull(), F.lit(None).cast("double"))
        .when(
            exponent == 255,
            F.when(mantissa == 0, sign * F.lit(float("inf"))).otherwise(F.lit(float("nan"))),
        )
        .when(exponent == 0, sign * mantissa.cast("double") * F.pow(F.lit(2.0), F.lit(-149.0)))
        .otherwise(
            sign
            * (mantissa + F.lit(1 << 23)).cast("double")
            * F.pow(F.lit(2.0), (exponent - 150).cast("double"))
        )
    )


def utf8_text(data) -> Column:
    """The bytes as a string when they are valid UTF-8, else null."""
    text = _col(data).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def base64_strict(text) -> Column:
    """Standard base64 decoding, with or without padding.

    Null when the text is null, holds characters outside the alphabet, has
    wrong padding, or leaves one lone character.  Empty text gives empty bytes.
    The alphabet check comes first because the decoder itself skips spaces.
    """
    text = _col(text)
    return F.when(text.rlike(r"^[A-Za-z0-9+/]*={0,2}\z"), F.try_to_binary(text, F.lit("base64")))


def base64_plain(data) -> Column:
    """Standard padded base64 text without line breaks."""
    return F.regexp_replace(F.base64(_col(data)), "[\r\n]", "")


def fixed_hex(value, width: int) -> Column:
    """Upper-case hex digits of a non-negative integer, left-padded to ``width``."""
    return F.lpad(F.hex(_col(value).cast("bigint")), width, "0")
