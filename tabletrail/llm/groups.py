"""Comparing the members of candidate groups pair by pair, however large a group is.

A group is dealt into blocks of bounded size, and every two blocks meet in one step of
work. No step holds more than two blocks and no pair is ever a row of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ("group", "low", "high")


def meetings(group: Column, parts: Column, member: Column) -> Column:
    """Array of the block pairs in which a member of a group of ``parts`` blocks takes part.

    Each is a struct ``group, low, high, block``: two block numbers and the member's own.
    """
    own = F.pmod(F.xxhash64(member), parts).cast("int")
    return F.transform(F.sequence(F.lit(0), parts.cast("int") - 1), lambda other: F.struct(
        group.alias("group"), F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), own.alias("block")
    ))


def per_group(
    rows: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str, keys: tuple[str, ...] = KEYS
) -> DataFrame:
    """Apply ``work`` to the rows of every block pair, or of every other combination of bigint or int ``keys``.

    Rows are sorted, so a task streams through its partition and holds one group at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, n = [], 0
        for table in _runs(batches, keys):
            out = work(table)
            if out.num_rows:
                done.append(out)
                n += out.num_rows
            if n > 10_000:
                yield from pa.concat_tables(done).combine_chunks().to_batches()
                done, n = [], 0
        if done:
            yield from pa.concat_tables(done).combine_chunks().to_batches()

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _runs(batches: Iterator[pa.RecordBatch], names: tuple[str, ...]) -> Iterator[pa.Table]:
    """Consecutive rows with equal keys."""
    last, waiting = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in names], 1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            key = tuple(keys[low])
            if waiting and key != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(low, high - low))
            last = key
    if waiting:
        yield pa.Table.from_batches(waiting)


def may_meet(table: pa.Table) -> np.ndarray:
    """Which pairs of rows belong to this meeting: those across blocks, or all within one block."""
    block = table["block"].to_numpy()
    if table["low"][0].as_py() == table["high"][0].as_py():
        return ~np.eye(len(block), dtype=bool)
    return block[:, None] != block[None, :]


def roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row of each row's connected part."""
    out = np.where(linked.any(0), -1, np.arange(len(linked)))  # most rows have no link
    for i in np.flatnonzero(out < 0):
        if out[i] < 0:
            front = np.array([i])
            out[i] = i
            while len(front):
                front = np.flatnonzero(linked[front].any(0) & (out < 0))
                out[front] = i
    return out
