"""Deterministic splits of rows into parts.

A split keyed on a row id hashes the id with the seed, so a row lands in the same
part on every run, whatever the partitioning or the number of executors, and no
shuffle or sampling pass is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RESOLUTION = 1_000_000


def unit_hash(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the key and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_RESOLUTION)) / F.lit(float(_RESOLUTION))


def keyed_part(key: Column | str, weights: Sequence[float], names: Sequence[str], seed: int) -> Column:
    """Name of the part each row falls in, for parts sized in proportion to ``weights``."""
    k = F.col(key) if isinstance(key, str) else key
    u = unit_hash(k, seed)
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(u < bound, F.lit(name)).otherwise(expr)
    return expr


def random_split(df: DataFrame, weights: Sequence[float], seed: int, key: str | None = None) -> list[DataFrame]:
    """Split into parts by weight. With a key the split is stable (see module doc);
    without one, Spark's seeded ``randomSplit`` is used."""
    if key is None:
        return df.randomSplit(list(weights), seed)
    names = [str(i) for i in range(len(weights))]
    part = keyed_part(key, weights, names, seed)
    return [df.where(part == n) for n in names]


def threshold_split(df: DataFrame, col: str, at: float) -> tuple[DataFrame, DataFrame]:
    """Rows with ``col <= at`` and the rest."""
    return df.where(F.col(col) <= at), df.where(F.col(col) > at)
