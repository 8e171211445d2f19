"""Evaluation metrics as single aggregations over label and prediction columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrail.functions.math import squared_error


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: ``rows, mse, rmse, mae, r2`` over rows with both values present.

    ``r2 = 1 - SSE / SST`` with SST from the population variance of the label.
    """
    y, p = _col(label), _col(prediction)
    both = y.isNotNull() & p.isNotNull() & ~F.isnan(y) & ~F.isnan(p)
    ye, pe = F.when(both, y), F.when(both, p)
    agg = df.agg(
        F.count(ye).alias("rows"),
        F.avg(squared_error(ye, pe)).alias("mse"),
        F.avg(F.abs(ye - pe)).alias("mae"),
        F.sum(squared_error(ye, pe)).alias("sse"),
        (F.var_pop(ye) * F.count(ye)).alias("sst"),
    )
    return agg.select(
        "rows", "mse", F.sqrt("mse").alias("rmse"), "mae", (F.lit(1.0) - F.try_divide("sse", "sst")).alias("r2")
    )


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: ``rows``, ``correct`` and ``accuracy`` (null when there are no rows)."""
    hit = _col(label).cast("double") == _col(prediction).cast("double")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(hit, F.lit(False))).alias("correct")).select(
        "rows", "correct", F.try_divide(F.col("correct").cast("double"), F.col("rows")).alias("accuracy")
    )


def scored_error(predictions: DataFrame, label: str, prediction: str) -> DataFrame:
    """Squared-error figures of predictions where some could not be scored (NaN).

    One row: ``test_rows``, ``scored_rows``, ``dropped_rows``, ``mse`` and ``rmse``
    over scored rows, and ``mse_all``, the same error sum divided by all rows.
    """
    y, p = _col(label), _col(prediction)
    scored = p.isNotNull() & ~F.isnan(p)
    err = F.when(scored, squared_error(y, p))
    agg = predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(scored).alias("scored_rows"),
        F.sum(err).alias("sse"),
    )
    return agg.select(
        "test_rows",
        "scored_rows",
        (F.col("test_rows") - F.col("scored_rows")).alias("dropped_rows"),
        F.try_divide("sse", "scored_rows").alias("mse"),
        F.sqrt(F.try_divide("sse", "scored_rows")).alias("rmse"),
        F.try_divide("sse", "test_rows").alias("mse_all"),
    )
