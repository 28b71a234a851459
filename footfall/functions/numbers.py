"""Percentages and integer conversions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(value: Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals by scaling, rounding half to even and scaling back."""
    scale = 10**places
    return F.rint(value * scale) / scale


def safe_percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage with two decimal places, or null if ``denominator`` is 0."""
    return round_even(F.try_divide(numerator * 100.0, denominator))


def wrap_to_byte(value: Column) -> Column:
    """Cast an integer to a signed byte, wrapping modulo 256 into -128..127."""
    return (F.pmod(value.cast("bigint") + 128, F.lit(256)) - 128).cast("tinyint")
