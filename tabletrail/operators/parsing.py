"""Line parsers for numeric, rating, play-count and alias text files.

Each parser is a column expression over a ``line`` column, so a file is parsed in
the scan's own stage with no Python and no shuffle. Parsers keep a line only when
every field they need is valid and report rejects as a count, never by failing.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tabletrail.functions.math import array_sum
from tabletrail.functions.text import NUMBER_TOKEN, is_int32, split_fields, split_quoted

WHITESPACE_SEPARATOR = r"[ \t]"
RATING_SEPARATOR = "::"


def int_row_numbers(line: Column) -> Column:
    """The line's quote-aware tokens as ints when all are 32-bit integers, else null."""
    tokens = split_quoted(line)
    return F.when(F.coalesce(F.forall(tokens, is_int32), F.lit(False)), F.transform(tokens, lambda t: t.cast("int")))


def int_rows(lines: DataFrame, line: str = "line", key: str = "line_id") -> DataFrame:
    """Kept lines of a numeric file as ``key, numbers array<int>``."""
    return lines.select(key, int_row_numbers(F.col(line)).alias("numbers")).where(F.col("numbers").isNotNull())


def count_rejects(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: ``rejected_lines``, the lines with a token that is not an int."""
    return lines.agg(F.count_if(int_row_numbers(F.col(line)).isNull()).alias("rejected_lines"))


def explode_numbers(rows: DataFrame, numbers: str = "numbers", key: str = "line_id") -> DataFrame:
    """One row per number: ``key, position`` (1-based) and ``value`` as a double."""
    return rows.select(key, F.posexplode(numbers).alias("pos", "n")).select(
        key, (F.col("pos") + 1).alias("position"), F.col("n").cast("double").alias("value")
    )


def numeric_profile(lines: DataFrame, line: str = "line") -> DataFrame:
    """Reject counts, value statistics and line-sum statistics in one pass.

    Each line is parsed once; rejected lines explode to a single row with no
    position, kept lines to one row per value. A single global aggregation (partial
    per task, then merged) then counts each line once and computes population
    statistics of the values and of the per-line sums.
    """
    parsed = lines.select(int_row_numbers(F.col(line)).alias("numbers"))
    exploded = parsed.select(
        array_sum(F.col("numbers")).alias("line_sum"),
        F.posexplode_outer("numbers").alias("pos", "n"),
    )
    first = F.col("pos") == 0
    value = F.col("n").cast("double")
    line_sum = F.when(first, F.col("line_sum"))
    return exploded.agg(
        F.count_if(F.col("pos").isNull() | first).alias("lines_read"),
        F.count_if(first).alias("lines_kept"),
        F.count_if(F.col("pos").isNull()).alias("lines_rejected"),
        F.count(value).alias("value_count"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("value_sum"),
        F.avg(value).alias("value_mean"),
        F.stddev_pop(value).alias("value_stdev"),
        F.min(value).alias("value_min"),
        F.max(value).alias("value_max"),
        F.count(line_sum).alias("line_count"),
        F.coalesce(F.sum(line_sum), F.lit(0.0)).alias("line_sum_total"),
        F.avg(line_sum).alias("line_sum_mean"),
        F.stddev_pop(line_sum).alias("line_sum_stdev"),
        F.min(line_sum).alias("line_sum_min"),
        F.max(line_sum).alias("line_sum_max"),
    )


def token_sum(lines: DataFrame, line: str = "line") -> DataFrame:
    """Sum of the numeric tokens of a CSV text, counting the others instead of failing.

    A token, trimmed, is numeric when it is a signed decimal with an optional
    exponent; ``NaN``, words and empty tokens are counted as bad.
    """
    tokens = F.transform(split_quoted(F.col(line)), lambda t: F.trim(t))
    numeric = F.filter(tokens, lambda t: t.rlike(NUMBER_TOKEN))
    per_line = lines.select(
        F.array_size(tokens).alias("n"),
        (F.array_size(tokens) - F.array_size(numeric)).alias("bad"),
        F.aggregate(numeric, F.lit(0.0), lambda acc, t: acc + t.cast("double")).alias("s"),
    )
    return per_line.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("token_count"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("bigint").alias("bad_token_count"),
        F.coalesce(F.sum("s"), F.lit(0.0)).alias("total"),
    )


# Token grammars used inside whole-line patterns (no anchors).
_INT = r"[+-]?[0-9]+"
_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def delimited_line_pattern(separator: str, n_ints: int, with_number: bool) -> str:
    """Whole-line pattern: ``n_ints`` integer fields, optionally a number field,
    then optionally a separator and anything (further fields are ignored).

    Fields cannot contain the separator, so matching this pattern is the same as
    splitting at every separator and checking the leading fields, but it reads
    each line once instead of splitting it once per field reference.
    """
    fields = [f"({_INT})"] * n_ints + ([f"({_NUMBER})"] if with_number else [])
    return "(?s)^" + separator.join(fields) + f"(?:{separator}.*)?\\z"


def parse_delimited_ids(line: Column, separator: str, n_ints: int, with_number: bool) -> tuple[Column, list[Column]]:
    """Validate the leading fields of ``line`` and return (keep flag, parsed fields).

    The first ``n_ints`` fields must be 32-bit integers and, with ``with_number``,
    the next a finite decimal (exponent allowed). Invalid fields parse to null.
    """
    pattern = delimited_line_pattern(separator, n_ints, with_number)
    fields = [F.regexp_extract(line, pattern, i + 1).try_cast("int") for i in range(n_ints)]
    if with_number:
        number = F.regexp_extract(line, pattern, n_ints + 1).try_cast("double")
        fields.append(F.when(F.abs(number) < F.lit(float("inf")), number))
    keep = line.rlike(pattern)
    for f in fields:
        keep = keep & f.isNotNull()
    return F.coalesce(keep, F.lit(False)), fields


def _kept(lines: DataFrame, keep: Column, key: str, fields: dict[str, Column], observation: Observation | None) -> DataFrame:
    """``key`` and the parsed fields of the lines to ``keep``, which are those whose fields are all valid.

    With an observation, count lines read and rejected in the same pass (each line once,
    whatever the number of later actions on the result). The fields are then parsed before
    they are counted, so that the pattern is not matched again for the kept lines.
    """
    columns = [F.col(key), *(f.alias(name) for name, f in fields.items())]
    if observation is None:
        return lines.where(keep).select(*columns)
    valid = reduce(and_, (F.col(name).isNotNull() for name in fields))
    parsed = lines.select(*columns).observe(
        observation, F.count(F.lit(1)).alias("lines_read"), F.count_if(~valid).alias("lines_rejected")
    )
    return parsed.where(valid)


def parse_ratings(
    lines: DataFrame, line: str = "line", key: str = "line_id", observation: Observation | None = None
) -> DataFrame:
    """``user::movie::rating[::more]`` lines to ``key, user_id, movie_id, rating``."""
    keep, (user, movie, rating) = parse_delimited_ids(F.col(line), RATING_SEPARATOR, 2, True)
    return _kept(lines, keep, key, {"user_id": user, "movie_id": movie, "rating": rating}, observation)


def parse_play_counts(
    lines: DataFrame, line: str = "line", key: str = "line_id", observation: Observation | None = None
) -> DataFrame:
    """``user artist count`` lines (single space or tab separators) to plays.

    Leading blanks and doubled separators make empty fields, which reject the line.
    """
    keep, (user, artist, plays) = parse_delimited_ids(F.col(line), WHITESPACE_SEPARATOR, 2, True)
    return _kept(lines, keep, key, {"user_id": user, "artist_id": artist, "plays": plays}, observation)


def parse_aliases(lines: DataFrame, line: str = "line", key: str = "line_id") -> DataFrame:
    """``alias<TAB>canonical`` lines to ``key, alias_id, canonical_id``.

    A line with an empty alias field is dropped rather than read as id 0 (an empty
    field is not an integer); a line whose first two fields are not both integers
    is rejected.
    """
    keep, (alias, canonical) = parse_delimited_ids(F.col(line), WHITESPACE_SEPARATOR, 2, False)
    return lines.where(keep).select(
        key, alias.alias("alias_id"), canonical.alias("canonical_id")
    )


def line_tokens(lines: DataFrame, line: str = "line", key: str = "line_id") -> DataFrame:
    """Tokens between commas (quotes kept), trailing empty tokens dropped."""
    return lines.select(key, split_fields(F.col(line), ",", drop_trailing=True).alias("tokens"))


def quoted_tokens(lines: DataFrame, line: str = "line", key: str = "line_id") -> DataFrame:
    """Quote-aware CSV tokens of each line, untrimmed."""
    return lines.select(key, split_quoted(F.col(line)).alias("tokens"))
