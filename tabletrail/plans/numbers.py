"""Jobs and queries over a comma-separated numeric text file (``number_lines``).

A line splits at commas outside double quotes; quoted tokens are unquoted. A line
of 32-bit integers only is kept; any other line is rejected and counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrail.operators import parsing, stats
from tabletrail.plans.results import JobResult
from tabletrail.sources.files import read_lines
from tabletrail.sources.tables import read_table

# --- reference SQL (DuckDB) ------------------------------------------------------------

QUOTED_TOKENS_CTE_SQL = r"""
quoted AS (
  SELECT line_id, line,
    CASE WHEN line = '' THEN [''] ELSE list_transform(
      regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
      lambda t: CASE WHEN length(t) >= 2 AND t[1] = '"' AND t[-1] = '"' THEN t[2:-2] ELSE t END) END AS tokens
  FROM number_lines),
kept AS (
  SELECT line_id, list_transform(tokens, lambda t: CAST(t AS INTEGER)) AS numbers
  FROM quoted
  WHERE list_bool_and(list_transform(tokens,
          lambda t: coalesce(regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS INTEGER) IS NOT NULL, false)))),
int_values AS (
  SELECT line_id, position, CAST(numbers[position] AS DOUBLE) AS value
  FROM (SELECT line_id, numbers, unnest(generate_series(1, len(numbers))) AS position FROM kept)),
line_sums AS (
  SELECT line_id, CAST(list_sum(numbers) AS DOUBLE) AS line_sum FROM kept)
"""

QUOTED_TOKENS_SQL = f"WITH {QUOTED_TOKENS_CTE_SQL.strip()} SELECT line_id, tokens FROM quoted"

LINE_TOKENS_SQL = """
SELECT line_id,
  CASE WHEN line = '' THEN ['']
       WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
       ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS tokens
FROM number_lines
"""

INT_ROWS_SQL = f"WITH {QUOTED_TOKENS_CTE_SQL.strip()} SELECT line_id, numbers FROM kept"

INT_ROW_REJECTS_SQL = f"""
WITH {QUOTED_TOKENS_CTE_SQL.strip()}
SELECT CAST((SELECT count(*) FROM number_lines) - (SELECT count(*) FROM kept) AS BIGINT) AS rejected_lines
"""

INT_VALUES_SQL = f"WITH {QUOTED_TOKENS_CTE_SQL.strip()} SELECT line_id, CAST(position AS INT) AS position, value FROM int_values"

INT_VALUE_STATS_SQL = f"""
WITH {QUOTED_TOKENS_CTE_SQL.strip()}
SELECT CAST(count(value) AS BIGINT) AS count, coalesce(sum(value), 0.0) AS total, avg(value) AS mean,
       stddev_pop(value) AS stdev, min(value) AS min, max(value) AS max
FROM int_values
"""

INT_ROW_SUM_STATS_SQL = f"""
WITH {QUOTED_TOKENS_CTE_SQL.strip()}
SELECT CAST(count(line_sum) AS BIGINT) AS count, coalesce(sum(line_sum), 0.0) AS total, avg(line_sum) AS mean,
       stddev_pop(line_sum) AS stdev, min(line_sum) AS min, max(line_sum) AS max
FROM line_sums
"""

NUMERIC_FILE_PROFILE_SQL = f"""
WITH {QUOTED_TOKENS_CTE_SQL.strip()}
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM number_lines) AS lines_read,
  (SELECT CAST(count(*) AS BIGINT) FROM kept) AS lines_kept,
  (SELECT CAST(count(*) AS BIGINT) FROM number_lines) - (SELECT CAST(count(*) AS BIGINT) FROM kept) AS lines_rejected,
  v.value_count, v.value_sum, v.value_mean, v.value_stdev, v.value_min, v.value_max,
  s.line_sum_mean, s.line_sum_stdev, s.line_sum_min, s.line_sum_max
FROM (SELECT CAST(count(value) AS BIGINT) AS value_count, coalesce(sum(value), 0.0) AS value_sum,
             avg(value) AS value_mean, stddev_pop(value) AS value_stdev, min(value) AS value_min,
             max(value) AS value_max FROM int_values) v,
     (SELECT avg(line_sum) AS line_sum_mean, stddev_pop(line_sum) AS line_sum_stdev,
             min(line_sum) AS line_sum_min, max(line_sum) AS line_sum_max FROM line_sums) s
"""

NUMBER_FILE_SUM_SQL = f"""
WITH {QUOTED_TOKENS_CTE_SQL.strip()},
trimmed AS (SELECT unnest(tokens) AS t FROM quoted)
SELECT CAST(count(*) AS BIGINT) AS token_count,
       CAST(count(*) FILTER (WHERE NOT regexp_full_match(trim(t), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS BIGINT)
         AS bad_token_count,
       coalesce(sum(TRY_CAST(trim(t) AS DOUBLE)) FILTER (
         WHERE regexp_full_match(trim(t), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')), 0.0) AS total
FROM trimmed
"""

# --- jobs --------------------------------------------------------------------------------


def read_numeric_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a numeric file: a Parquet table with a ``line`` column, or text."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("line")
    return read_lines(spark, path).select(F.col("value").alias("line"))


def numeric_file_profile_job(spark: SparkSession, path: str) -> JobResult:
    """Read a numeric file as lines, keep lines of integers, count rejects once each,
    and profile the values and the per-line sums, all in one pass."""
    profile = parsing.numeric_profile(read_numeric_lines(spark, path))
    return JobResult(table=profile)


def number_file_sum_job(spark: SparkSession, path: str) -> JobResult:
    """Sum every numeric token of a CSV text, counting bad tokens instead of failing."""
    return JobResult(table=parsing.token_sum(read_numeric_lines(spark, path)))


# --- named queries -----------------------------------------------------------------------


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "number_lines")


def line_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Each line split at every comma, trailing empty tokens dropped."""
    return parsing.line_tokens(_lines(spark, base))


def quoted_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Each line split into quote-aware tokens."""
    return parsing.quoted_tokens(_lines(spark, base))


def int_rows(spark: SparkSession, base: str) -> DataFrame:
    """Lines whose tokens are all 32-bit integers, as integer arrays."""
    return parsing.int_rows(_lines(spark, base))


def int_row_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Number of rejected lines, each counted once."""
    return parsing.count_rejects(_lines(spark, base))


def int_values(spark: SparkSession, base: str) -> DataFrame:
    """Every integer of the kept lines with its 1-based position, as a double."""
    return parsing.explode_numbers(parsing.int_rows(_lines(spark, base)))


def int_value_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, total, mean, population stdev, min and max of all kept integers."""
    return stats.value_stats(int_values(spark, base), "value")


def int_row_sum_stats(spark: SparkSession, base: str) -> DataFrame:
    """The same statistics over one sum per kept line."""
    p = parsing.numeric_profile(_lines(spark, base))
    return p.select(
        F.col("line_count").alias("count"),
        F.col("line_sum_total").alias("total"),
        F.col("line_sum_mean").alias("mean"),
        F.col("line_sum_stdev").alias("stdev"),
        F.col("line_sum_min").alias("min"),
        F.col("line_sum_max").alias("max"),
    )


def numeric_file_profile(spark: SparkSession, base: str) -> DataFrame:
    """Whole profile of the numeric file: line counts, value and line-sum statistics."""
    return numeric_file_profile_job(spark, f"{base.rstrip('/')}/number_lines.parquet").table.drop(
        "line_count", "line_sum_total"
    )


def number_file_sum(spark: SparkSession, base: str) -> DataFrame:
    """Sum of every numeric token, with token and bad-token counts."""
    return number_file_sum_job(spark, f"{base.rstrip('/')}/number_lines.parquet").table
