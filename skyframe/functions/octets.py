"""Decode big-endian numbers from binary columns. Octet positions are 1-based, as in file format specifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, getbit, greatest, lit, shiftright, signum, when

from skyframe.functions.numbers import as_column


def read_unsigned(data: Column | str, start: Column | int, size: int = 1) -> Column:
    """Read an unsigned integer of ``size`` octets. Return null if ``start`` is past the end of the data."""
    return conv(F.hex(as_column(data).substr(lit(start), lit(size))), 16, -10).cast(
        "bigint"
    )


def read_signed(data: Column | str, start: Column | int, size: int = 1) -> Column:
    """Read a sign-magnitude integer of ``size`` octets."""
    bits = read_unsigned(data, start, size)
    sign_bit = 1 << (8 * size - 1)
    return when(bits >= sign_bit, sign_bit - bits).otherwise(bits)


def read_ieee_float(data: Column | str, start: Column | int, size: int = 4) -> Column:
    """Read a finite IEEE 754 float of 4 or 8 octets as a double."""
    fraction_bits, bias = {4: (23, 127), 8: (52, 1023)}[size]
    bits = read_unsigned(data, start, size)
    exponent = shiftright(bits, fraction_bits).bitwiseAND(2 * bias + 1)
    significand = bits.bitwiseAND((1 << fraction_bits) - 1) / float(
        1 << fraction_bits
    ) + signum(exponent)
    sign = 1 - 2 * getbit(bits, lit(8 * size - 1))
    return sign * significand * F.pow(2.0, greatest(exponent, lit(1)) - bias)
