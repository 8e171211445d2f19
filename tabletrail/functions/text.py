"""Tokenizing and validating dirty text fields with built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token grammars (Java regular expressions, whole-string anchored).
INT_TOKEN = r"^[+-]?[0-9]+\z"
DIGITS = r"^[0-9]+\z"
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
NUMBER_TOKEN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# One comma-led token: anything up to the next comma outside double quotes. A quote
# that is never closed is a plain character.
_QUOTED_TOKEN = r',((?:[^",]++|"[^"]*+"|")*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: Column | str, pattern: str = ",", drop_trailing: bool = True) -> Column:
    """Split text at every match of ``pattern``, quotes being plain characters.

    With ``drop_trailing`` the result follows Java's ``String.split``: trailing empty
    tokens are removed, so ``1,2,,`` gives two tokens and a line of only separators
    gives none, while an empty line still gives one empty token.
    """
    c = _col(c)
    if not drop_trailing:
        return F.split(c, pattern, -1)
    stripped = F.regexp_replace(c, f"(?:{pattern})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def split_quoted(c: Column | str) -> Column:
    """Split a CSV line at commas outside double quotes, unquoting quoted fields.

    Quoted commas stay inside their token, trailing empty tokens are kept and an
    empty line is one empty token. One regular-expression scan per line, so the cost
    is linear in the line length.
    """
    c = _col(c)
    tokens = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_QUOTED_TOKEN), 1)
    unquoted = F.transform(
        tokens,
        lambda t: F.when(
            t.rlike(r'^"[^"]*"\z') & (F.length(t) >= 2), F.substring(t, 2, F.length(t) - 2)
        ).otherwise(t),
    )
    return F.when(c == "", F.array(F.lit(""))).otherwise(unquoted)


def is_int32(token: Column) -> Column:
    """True when the token is an optional sign and digits within 32-bit range."""
    return F.coalesce(token.rlike(INT_TOKEN) & token.try_cast("int").isNotNull(), F.lit(False))


def plain_decimal_or_null(c: Column | str) -> Column:
    """Trimmed text if it is digits with an optional fraction, of any length."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t)


def digits_or_null(c: Column | str) -> Column:
    """Trimmed text if it is digits only, of any length."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DIGITS), t)


def normalized_label(c: Column | str) -> Column:
    """Trim blanks and lower-case, so that case and padding variants group together."""
    return F.lower(F.trim(_col(c)))
