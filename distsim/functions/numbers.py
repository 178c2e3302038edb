"""Scalar helpers that give IEEE-754 results where Spark's ANSI mode would raise or return NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
NAN = float("nan")

# A decimal number in plain or exponent notation with an optional sign, e.g. 12, -0, 3.5e2, .5
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed decimal integer.
DECIMAL_INTEGER = r"^[+-]?[0-9]+$"


def parse_decimal(text: Column) -> Column:
    """``text`` (spaces trimmed) as a double if it is a plain or exponent decimal number, else NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast("double"))


def non_negative_finite(value: Column) -> Column:
    """``value`` if it is finite and not negative (``-0`` becomes ``0.0``), else NULL."""
    ok = (value >= 0) & (value < F.lit(INF))
    return F.when(ok, F.when(value == 0, F.lit(0.0)).otherwise(value))


def parse_count(text: Column) -> Column:
    """A non-negative finite number parsed from ``text`` (spaces trimmed), else NULL.

    Hexadecimal, ``NaN``, ``Infinity``, thousands separators and values that overflow a double
    are rejected; ``-0`` gives ``0.0``.
    """
    return non_negative_finite(parse_decimal(text))


def parse_int(text: Column) -> Column:
    """An optionally signed decimal integer that fits an ``int``, else NULL."""
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast("int"))


def div_or_zero(num: Column, den: Column) -> Column:
    """``num / den``, or 0 when ``den`` is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def ieee_div(num: Column, den: Column) -> Column:
    """``num / den`` with Java double semantics: x/0 is +-Infinity, 0/0 is NaN."""
    by_zero = F.when(num > 0, F.lit(INF)).when(num < 0, F.lit(-INF)).otherwise(F.lit(NAN))
    return F.when(den == 0, by_zero).otherwise(num / den)


def ieee_ln(x: Column) -> Column:
    """Natural log with Java semantics: ln(0) is -Infinity, ln of a negative number is NaN."""
    return F.when(x > 0, F.log(x)).when(x == 0, F.lit(-INF)).otherwise(F.lit(NAN))
