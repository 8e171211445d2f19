"""Scalar math with the null conventions the reports need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ln(c: Column | str) -> Column:
    """Natural logarithm; null unless the value is above 0."""
    return F.when(_col(c) > 0, F.log(_col(c)))


def log10(c: Column | str) -> Column:
    """Base-10 logarithm; null unless the value is above 0."""
    return F.when(_col(c) > 0, F.log10(_col(c)))


def sqrt(c: Column | str) -> Column:
    """Square root; null for negative values instead of NaN."""
    return F.when(_col(c) >= 0, F.sqrt(_col(c)))


def hypot(x: Column | str, y: Column | str) -> Column:
    """``sqrt(x^2 + y^2)`` without intermediate overflow (Java's ``Math.hypot``)."""
    return F.hypot(_col(x), _col(y))


def bucket(c: Column | str, width: int) -> Column:
    """``c - c % width`` truncated toward zero to an int: 29.9 gives 20, -17 gives -10."""
    v = _col(c)
    return (v - v % F.lit(width)).try_cast("int")


def array_sum(c: Column | str) -> Column:
    """Sum of a numeric array as a double (0.0 for an empty array)."""
    return F.aggregate(_col(c), F.lit(0.0), lambda acc, x: acc + x.cast("double"))


def squared_error(label: Column | str, prediction: Column | str) -> Column:
    """``(label - prediction)^2``."""
    return F.pow(_col(label) - _col(prediction), 2)
