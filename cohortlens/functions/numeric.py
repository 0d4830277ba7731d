"""Numeric expressions: parsing workbook text cells and log transforms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.text import strip_ws

# A decimal number with optional sign, fraction and exponent, ASCII digits only.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Infinity written as inf or infinity, any case, with an optional sign.
INFINITY_PATTERN = r"^(?i)[+-]?inf(inity)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_numeric(text: Column | str) -> Column:
    """Parse a text cell as a number; anything that is not plainly a number is null.

    ``try_cast`` alone would accept Java-style literals such as ``1d`` or
    ``0x1p3`` and turn ``NaN`` into a value that poisons averages, so the text
    must first match a plain decimal pattern (or an infinity).
    """
    t = strip_ws(_col(text))
    is_number = t.rlike(NUMBER_PATTERN)
    is_infinity = t.rlike(INFINITY_PATTERN)
    return (
        F.when(is_number, t.try_cast("double"))
        .when(is_infinity & t.startswith("-"), F.lit(float("-inf")))
        .when(is_infinity, F.lit(float("inf")))
    )


def cell_value(num_value: Column | str, text_value: Column | str) -> Column:
    """Value of a decoded spreadsheet cell: the numeric value, else the parsed text."""
    return F.coalesce(_col(num_value), coerce_numeric(text_value))


def log2p1(c: Column | str) -> Column:
    """log2(x + 1) written as ln(x + 1) / ln(2); null when x <= -1."""
    return F.ln(_col(c) + F.lit(1.0)) / F.ln(F.lit(2.0))


def ln1p(c: Column | str) -> Column:
    """Natural log of 1 + x after a cast to double; null when x <= -1."""
    return F.log1p(_col(c).cast("double"))


def abs_difference(a: Column | str, b: Column | str) -> Column:
    """Absolute difference of two values; the direction is discarded."""
    return F.abs(_col(a) - _col(b))
