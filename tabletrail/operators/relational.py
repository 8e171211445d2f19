"""Small relational operators: projection, filters, missing values, ordering, limits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Select columns (pruned down to the scan)."""
    return df.select(*cols)


def derive(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace columns from expressions."""
    return df.withColumns(exprs)


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns."""
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, types: Mapping[str, str], lenient: bool = True) -> DataFrame:
    """Cast columns; ``lenient`` gives null for unreadable values instead of failing."""
    return df.withColumns({c: (F.col(c).try_cast(t) if lenient else F.col(c).cast(t)) for c, t in types.items()})


def filter_equal(df: DataFrame, col: str | Column, value) -> DataFrame:
    """Rows where the column equals a value (pushed to the scan as a filter)."""
    c = F.col(col) if isinstance(col, str) else col
    return df.where(c == F.lit(value))


def filter_range(df: DataFrame, col: str, above=None, at_most=None) -> DataFrame:
    """Rows with ``above < col <= at_most`` (either bound optional)."""
    cond = F.lit(True)
    if above is not None:
        cond = cond & (F.col(col) > above)
    if at_most is not None:
        cond = cond & (F.col(col) <= at_most)
    return df.where(cond)


def filter_missing(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is null."""
    return df.where(F.col(col).isNull())


def complete_flag(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """True when none of the columns is null or NaN (NaN checked on float columns)."""
    cols = list(subset) if subset else df.columns
    types = dict(df.dtypes)
    ok = F.lit(True)
    for c in cols:
        cond = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            cond = cond & ~F.isnan(c)
        ok = ok & cond
    return ok


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of the columns (all by default)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def missing_audit(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """One row: ``original_rows``, ``final_rows`` and ``dropped_rows`` of :func:`drop_missing`."""
    ok = complete_flag(df, subset)
    return df.agg(
        F.count(F.lit(1)).alias("original_rows"), F.count_if(ok).alias("final_rows")
    ).withColumn("dropped_rows", F.col("original_rows") - F.col("final_rows"))


def sort_ascending(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending, nulls first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def sort_descending(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort descending, nulls last."""
    return df.orderBy(*[F.col(k).desc_nulls_last() for k in keys])


def first_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a stated order, so that the result is repeatable."""
    return df.orderBy(*order_by).limit(n)


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def top_k(df: DataFrame, by: Sequence[Column], k: int, ties: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows ordered by ``by`` then the tie-breakers ``ties``.

    ``orderBy`` followed by ``limit`` plans as a per-partition top-k, so only k
    rows per partition reach the final merge.
    """
    return df.orderBy(*by, *ties).limit(k)
