"""Forecasts of monthly quantities, fitted to many series at once by plain aggregation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Squared error, as a share of the squared values, that counts as a perfect fit in doubles.
_PERFECT = 1e-10


def month_number(year: int, month: int) -> int:
    """Months since year 0, so that calendar months can be subtracted."""
    return year * 12 + month - 1


def monthly_forecasts(monthly: DataFrame, key: str, start: int, until: int, ahead: int) -> DataFrame:
    """Continue every series for ``ahead`` months from ``until`` and set the true values beside it.

    ``monthly`` has one row per ``key`` and ``month`` (see :func:`month_number`) with a ``qty``;
    months without a row count as 0. Returns ``key, month, forecast_qty, actual_qty`` for each key
    with a row before ``until``. Only the months from ``start`` to ``until`` make the forecast,
    which is never negative.

    Four least-squares models compete for every key: a constant level, a straight line, a level
    per calendar month, and a straight line on top of those levels. The Bayesian information
    criterion picks the one whose fit justifies its number of parameters, so noise is answered
    with the plain mean. All four follow from the same few sums, so a key is one row of one
    aggregation, however many series there are.
    """
    n = until - start
    if n < 24:
        raise ValueError("a forecast needs two years of history")
    places = [[t for t in range(n) if (start + t) % 12 == m] for m in range(12)]
    middle = [sum(p) / len(p) for p in places]  # mean time of each calendar month
    spread = sum((t - middle[m]) ** 2 for m, p in enumerate(places) for t in p)
    centre, whole_spread = (n - 1) / 2, n * (n * n - 1) / 12

    known = F.col("month").between(start, until - 1)
    sums = monthly.groupBy(key).agg(
        F.max(F.col("month") < until).alias("seen"),
        F.coalesce(F.sum(F.when(known, F.col("qty") * (F.col("month") - start))), F.lit(0.0)).alias("by_time"),
        F.coalesce(F.sum(F.when(known, F.col("qty") * F.col("qty"))), F.lit(0.0)).alias("squares"),
        *[F.coalesce(F.sum(F.when(known & (F.col("month") % 12 == m), F.col("qty"))), F.lit(0.0)).alias(f"season_{m}") for m in range(12)],
        *[F.coalesce(F.sum(F.when(F.col("month") == until + k, F.col("qty"))), F.lit(0.0)).alias(f"actual_{k}") for k in range(ahead)],
    ).where("seen")

    seasons = [F.col(f"season_{m}") for m in range(12)]
    fitted = sums.withColumn("level", sum(seasons[1:], seasons[0]) / n).withColumns({
        "slope": (F.col("by_time") - F.col("level") * n * centre) / whole_spread,
        "season_slope": (F.col("by_time") - sum((s * t for s, t in zip(seasons[1:], middle[1:])), seasons[0] * middle[0])) / spread,
        "level_error": F.col("squares") - F.col("level") * F.col("level") * n,
        "season_error": F.col("squares") - sum((s * s / len(p) for s, p in zip(seasons[1:], places[1:])), seasons[0] * seasons[0] / len(places[0])),
    })
    level, slope, season_slope = F.col("level"), F.col("slope"), F.col("season_slope")
    by_season = lambda k: F.col(f"season_{(until + k) % 12}") / len(places[(until + k) % 12])
    models = [  # parameters, squared error, forecast k months on
        (1, F.col("level_error"), lambda k: level),
        (2, F.col("level_error") - slope * slope * whole_spread, lambda k: level + slope * (n + k - centre)),
        (12, F.col("season_error"), by_season),
        (13, F.col("season_error") - season_slope * season_slope * spread,
         lambda k: by_season(k) + season_slope * (n + k - middle[(until + k) % 12])),
    ]
    scored = [
        F.struct(
            (n * F.ln(F.greatest(F.try_divide(error, F.col("squares")), F.lit(_PERFECT))) + size * math.log(n)).alias("score"),
            F.array(*[ahead_by(k) for k in range(ahead)]).alias("path"),
        )
        for size, error, ahead_by in models
    ]
    best = fitted.withColumn("path", F.array_min(F.array(*scored))["path"])
    steps = F.array(*[
        F.struct(
            F.lit(until + k).alias("month"), F.greatest(F.col("path")[k], F.lit(0.0)).alias("forecast_qty"), F.col(f"actual_{k}").alias("actual_qty")
        )
        for k in range(ahead)
    ])
    return best.select(key, F.inline(steps))
