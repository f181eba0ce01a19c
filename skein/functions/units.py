"""Unit conversions for forecast values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fahrenheit_to_celsius(f: Column | str) -> Column:
    """Whole degrees Celsius: (F - 32) x 5 / 9 rounded half to even, as int.

    The arithmetic is done in decimal on the value as written, so a reading
    such as 38.3 F gives exactly 3.5 C and rounds to 4, with no binary
    floating-point drift deciding the half-way cases.
    """
    exact = ((_col(f).cast("decimal(20,6)") - F.lit(32)) * F.lit(5)) / F.lit(9)
    return F.bround(exact, 0).cast("int")


def fraction_to_percent(x: Column | str) -> Column:
    """A 0-1 fraction as a percentage, unrounded."""
    return _col(x) * F.lit(100.0)


def trimmed_key(c: Column | str) -> Column:
    """A lookup key with leading and trailing white space (tabs included) removed.

    Inner commas and non-ASCII letters are kept as they are.
    """
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
