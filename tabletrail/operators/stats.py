"""Descriptive statistics, correlation, covariance and contingency tables.

Each statistic is one aggregation: partial aggregates per task, merged after a
single small shuffle (or none for global figures), so cost is one scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import Column, DataFrame, Window, functions as F

from tabletrail.functions.math import array_sum, bucket
from tabletrail.functions.text import INT_TOKEN, NUMBER_TOKEN, is_int32
from tabletrail.session import work_root


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_values(df: DataFrame, col: str) -> DataFrame:
    """One row: ``total``, the sum as a double, 0.0 for no rows."""
    return df.agg(F.coalesce(F.sum(F.col(col).cast("double")), F.lit(0.0)).alias("total"))


def value_stats(df: DataFrame, col: str) -> DataFrame:
    """One row: count, total (0 if none), mean, population stdev, min and max."""
    v = F.col(col).cast("double")
    return df.agg(
        F.count(v).alias("count"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("total"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("stdev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: non-null count, mean, sample stddev, min, max, as numbers.

    All columns are summarized in a single aggregation, then reshaped with
    ``stack`` into one row per column.
    """
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    entries = ", ".join(
        f"'{c}', `{c}__count`, `{c}__mean`, `{c}__stddev`, `{c}__min`, `{c}__max`" for c in cols
    )
    return wide.selectExpr(f"stack({len(cols)}, {entries}) AS (column_name, count, mean, stddev, min, max)")


def _pair_moments(a: Column, b: Column, nulls: str) -> tuple[Column, Column, Column]:
    if nulls == "zero":
        x, y = F.coalesce(a.cast("double"), F.lit(0.0)), F.coalesce(b.cast("double"), F.lit(0.0))
    elif nulls == "pairwise":
        both = a.isNotNull() & b.isNotNull()
        x, y = F.when(both, a.cast("double")), F.when(both, b.cast("double"))
    else:
        raise ValueError("nulls must be 'zero' or 'pairwise'")
    return F.covar_samp(x, y), F.stddev_samp(x), F.stddev_samp(y)


def correlation_covariance(df: DataFrame, pairs: Sequence[tuple[str, str]], nulls: str = "zero") -> DataFrame:
    """Pearson correlation and sample covariance for each column pair.

    ``nulls="zero"`` counts every row, a null taken as 0; ``"pairwise"`` uses rows
    where both are present. Correlation is null when either deviation is 0. All
    pairs come from one aggregation.
    """
    aggs = []
    for i, (a, b) in enumerate(pairs):
        cov, sa, sb = _pair_moments(F.col(a), F.col(b), nulls)
        aggs += [cov.alias(f"cov{i}"), sa.alias(f"sa{i}"), sb.alias(f"sb{i}")]
    wide = df.agg(*aggs)
    entries = ", ".join(
        f"'{a}', '{b}', try_divide(cov{i}, sa{i} * sb{i}), cov{i}" for i, (a, b) in enumerate(pairs)
    )
    return wide.selectExpr(f"stack({len(pairs)}, {entries}) AS (col_a, col_b, corr, cov)").select(
        "col_a", "col_b", F.when(F.col("corr").isNotNull() & ~F.isnan("corr"), F.col("corr")).alias("corr"), "cov"
    )


# Parts into which one axis of a contingency table is dealt; the other is copied to each.
AXIS_PARTS = 32


def crosstab_long(df: DataFrame, row: Column | str, col: Column | str, row_name: str, col_name: str) -> DataFrame:
    """Contingency table in long form: one row per pair of occurring values.

    Every value of ``row`` meets every value of ``col`` that occurs in the input
    (null is a value), with ``count`` 0 for pairs that never occur together. Counts
    come from one grouped aggregation. For the grid, the axis with more values is dealt
    into parts by hash and the other copied to each part, so every part is built by itself
    and neither axis has to fit on the driver.
    """
    pairs = df.select(_col(row).alias(row_name), _col(col).alias(col_name))
    # The pair counts are at most grid-sized; a reliable checkpoint computes them
    # in one pass over the input and serves the small reads that follow.
    work_root(df.sparkSession)
    counts = pairs.groupBy(row_name, col_name).agg(F.count(F.lit(1)).alias("count")).checkpoint(eager=True)
    few, many = sorted([row_name, col_name], key=lambda axis: counts.select(axis).distinct().count())
    dealt = counts.select(many).distinct().withColumn("__part", F.pmod(F.xxhash64(many), F.lit(AXIS_PARTS)).cast("int"))
    copied = counts.select(few).distinct().withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(AXIS_PARTS - 1))))
    grid = dealt.join(copied, "__part").drop("__part")
    found = counts.select(
        F.col(row_name).alias("__row"), F.col(col_name).alias("__col"), F.col("count").alias("__count")
    )
    keys = [F.col(row_name).eqNullSafe(F.col("__row")), F.col(col_name).eqNullSafe(F.col("__col"))]
    return grid.join(found, keys, "left").select(
        row_name, col_name, F.coalesce(F.col("__count"), F.lit(0)).cast("bigint").alias("count")
    )


def crosstab_wide(df: DataFrame, row: str, col: str, values: Sequence | None = None) -> DataFrame:
    """Contingency table with one column per value of ``col`` (gaps filled with 0).

    Pass ``values`` to fix the output schema and skip the extra pass that finds
    the distinct values (Spark refuses more than ``spark.sql.pivotMaxValues``).
    """
    keyed = df.select(
        F.col(row).alias(f"{row}_{col}"), F.coalesce(F.col(col).cast("string"), F.lit("null")).alias("__value")
    )
    grouped = keyed.groupBy(f"{row}_{col}")
    pivoted = grouped.pivot("__value", [str(v) for v in values]) if values else grouped.pivot("__value")
    return pivoted.count().na.fill(0)


def mean_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str], prefix: str = "avg_") -> DataFrame:
    """Mean of each column per group (nulls skipped; null if none)."""
    return df.groupBy(*keys).agg(*[F.avg(c).alias(f"{prefix}{c}") for c in cols])


def mean_all(df: DataFrame, cols: Sequence[str], prefix: str = "avg_") -> DataFrame:
    """Mean of each column over all rows, one row."""
    return df.agg(*[F.avg(c).alias(f"{prefix}{c}") for c in cols])


def count_by(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Number of rows per group (null keys form their own groups)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def correlation(df: DataFrame, pairs: Sequence[tuple[str, str]], nulls: str = "zero") -> DataFrame:
    """Pearson correlation per column pair (see :func:`correlation_covariance`)."""
    return correlation_covariance(df, pairs, nulls).select("col_a", "col_b", "corr")


def covariance(df: DataFrame, pairs: Sequence[tuple[str, str]], nulls: str = "zero") -> DataFrame:
    """Sample covariance per column pair (see :func:`correlation_covariance`)."""
    return correlation_covariance(df, pairs, nulls).select("col_a", "col_b", "cov")


def bucket_crosstab(df: DataFrame, row: str, col: str, width: int, name: str | None = None) -> DataFrame:
    """Contingency table of ``row`` against ``col`` cut into brackets of ``width``
    (``c - c % width``, truncated toward zero)."""

    return crosstab_long(df, row, bucket(col, width), row, name or f"{col}_bracket")


def row_sum_stats(df: DataFrame, numbers: str) -> DataFrame:
    """Statistics of one sum per row of a numeric array column (count, total, mean,
    population stdev, min, max)."""

    return value_stats(df.select(array_sum(F.col(numbers)).alias("row_sum")), "row_sum")


def column_profile(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """One row per column: ``rows``, ``nulls``, ``blanks`` (text that is empty after
    trimming; 0 for other types) and ``approx_distinct`` non-null values.

    A single aggregation covers every column; distinct values are HyperLogLog++
    estimates (relative error ``rsd``), so profiling a wide table costs one pass
    instead of one exact distinct count, each expanding the data, per column.
    """
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        blank = F.count_if(F.trim(col) == "") if types[c] == "string" else F.lit(0).cast("bigint")
        aggs += [
            F.count_if(col.isNull()).alias(f"n{i}"),
            blank.alias(f"b{i}"),
            F.approx_count_distinct(col, rsd).alias(f"d{i}"),
        ]
    wide = df.agg(*aggs)
    entries = ", ".join(f"'{c}', __rows, n{i}, b{i}, d{i}" for i, c in enumerate(df.columns))
    return wide.selectExpr(
        f"stack({len(df.columns)}, {entries}) AS (column_name, rows, nulls, blanks, approx_distinct)"
    )


def rows_below(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column (null lowest) with ``below``, the rows whose value is lower.

    Equal values are counted before anything is sorted, the different ones are sorted in
    range partitions, and only one sum per partition is gathered. The result is checkpointed,
    so that a join with it can be split at a frequent value.
    """
    work_root(df.sparkSession)
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(F.col(col).asc_nulls_first()).withColumn("_part", F.spark_partition_id()).checkpoint()
    up_to_here = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part").agg(F.sum("_n").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(up_to_here), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part").orderBy(F.col(col).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_before") + F.coalesce("_within", F.lit(0))
    placed = ranged.withColumn("_within", F.sum("_n").over(within)).join(F.broadcast(parts), "_part")
    return placed.select(col, below.alias("below")).checkpoint()


def frequency_ranks(df: DataFrame, col: str) -> DataFrame:
    """Every value of a column with ``place``, from 0 for the most frequent; equal counts go by value, nulls are left out.

    The values are ranked where they are, so a column with very many different ones is no problem.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg((-F.count(F.lit(1))).alias("fewer"))
    placed = rows_below(counts.select(F.struct("fewer", col).alias("order")), "order")
    return placed.select(f"order.{col}", F.col("below").alias("place"))


# Types that text can have, each holding all values of those before it.
_TEXT_TYPES = ("int", "bigint", "double", "string")


def text_types(df: DataFrame) -> DataFrame:
    """``position, column_name, inferred_type, row_count`` of every column of a table of texts.

    The type is the narrowest that all values of the column read as. One aggregation keeps
    the widest type needed so far, so the order of rows doesn't matter. A column without
    values is a string.
    """
    def needed(c: Column) -> Column:
        digits = c.rlike(INT_TOKEN)
        number = c.rlike(NUMBER_TOKEN) | c.rlike(r"^[+-]?(NaN|Infinity|Inf)\z")
        wider = F.when(digits & c.try_cast("bigint").isNotNull(), 1).when(number, 2).otherwise(3)
        return F.when(c.isNotNull(), F.when(is_int32(c), 0).otherwise(wider))

    widest = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*[F.coalesce(F.max(needed(F.col(c))), F.lit(3)) for c in df.columns]).alias("types"))
    name = lambda values, at: F.get(F.array(*[F.lit(v) for v in values]), at)
    return widest.select("row_count", F.posexplode("types").alias("at", "type")).select(
        (F.col("at") + 1).alias("position"), name(df.columns, F.col("at")).alias("column_name"),
        name(_TEXT_TYPES, F.col("type")).alias("inferred_type"), "row_count",
    )
