"""Exact amounts of money from numbers written as text.

Digits are multiplied as whole numbers with their decimals counted beside them, so a product
is exact up to 38 digits. Sums keep two parts: ``exact`` adds amounts with up to 14 decimals
below 10**14 as decimals, and ``beyond`` adds the rare others as doubles. Nothing is too long
to count, and ordinary sums are the same however the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"
_DECIMALS = 14
_LINE = f"decimal({2 * _DECIMALS},{_DECIMALS})"


def _decimals(number: Column) -> Column:
    """Digits behind the point of a plain decimal."""
    point = F.instr(number, ".")
    return F.when(point > 0, F.length(number) - point).otherwise(F.lit(0))


def _digits(number: Column) -> Column:
    """All digits of a plain decimal as a whole number; null beyond 38."""
    return F.replace(number, F.lit("."), F.lit("")).try_cast(_WHOLE)


def _product(price: Column, quantity: Column, rate: Column, rest: bool) -> tuple[Column, Column]:
    """``price * quantity * rate`` (or ``1 - rate``) in scientific notation, and its decimals.

    The text is null when the digits are more than 38.
    """
    share = _digits(rate)
    if rest:
        share = F.rpad(F.lit("1"), _decimals(rate) + 1, F.lit("0")).try_cast(_WHOLE) - share
    whole = F.try_multiply(F.try_multiply(_digits(price), _digits(quantity)), share)
    decimals = _decimals(price) + _decimals(rate)
    return F.concat(whole.cast("string"), F.lit("E-"), decimals.cast("string")), decimals


def line_value(price: Column, quantity: Column, rate: Column, rest: bool = True) -> Column:
    """``price * quantity * (1 - rate)``, or ``* rate`` without ``rest``, rounded once to a double.

    All three are text: plain decimals, and digits for the quantity; null if any is null.
    """
    text, _ = _product(price, quantity, rate, rest)
    share = 1 - rate.cast("double") if rest else rate.cast("double")
    return F.coalesce(text.cast("double"), price.cast("double") * quantity.cast("double") * share)


def line_amount(price: Column, quantity: Column, rate: Column, rest: bool = True) -> Column:
    """The value of :func:`line_value` in the two parts that sums are made of."""
    text, decimals = _product(price, quantity, rate, rest)
    exact = F.when(decimals <= _DECIMALS, text.try_cast(_LINE))
    return F.struct(exact.alias("exact"), F.when(exact.isNull(), line_value(price, quantity, rate, rest)).alias("beyond"))


def sum_amounts(amount: Column | str) -> Column:
    """Sum of the amounts that are not null, in the same two parts."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.struct(F.sum(c["exact"]).alias("exact"), F.sum(c["beyond"]).alias("beyond"))


def as_double(amount: Column | str) -> Column:
    """An amount as a double; null when no line counted."""
    c = F.col(amount) if isinstance(amount, str) else amount
    exact = c["exact"].cast("double")
    return F.when(c["beyond"].isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + c["beyond"])


def difference(amount: Column | str, less: Column | str) -> Column:
    """One amount minus another, as exact as the two."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (amount, less))
    whole = lambda c: F.coalesce(c["exact"], F.lit(0)).cast(f"decimal(37,{_DECIMALS})")  # a digit fewer keeps the decimals
    beyond = F.when(a["beyond"].isNotNull() | b["beyond"].isNotNull(), F.coalesce(a["beyond"], F.lit(0.0)) - F.coalesce(b["beyond"], F.lit(0.0)))
    return F.struct((whole(a) - whole(b)).alias("exact"), beyond.alias("beyond"))
