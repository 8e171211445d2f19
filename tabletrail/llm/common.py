"""Helpers shared by the corpus operators: stored intermediates and hashed words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabletrail.session import new_work_dir

# Bytes of text that one vectorised step handles; a longer text is a step of its own.
STEP_BYTES = 1 << 20


def read_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the input folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet under the session's shared folder and read it back.

    Cuts the lineage, so that neither a lost executor nor a second reader repeats the
    work before it. Every call uses a folder of its own.
    """
    path = new_work_dir(df.sparkSession, f"llm-{job}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def steps(offsets: np.ndarray, limit: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts take at most ``limit`` bytes together (or one long text)."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = max(int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1, low + 1)
        yield low, min(high, n)
        low = high


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


# Per byte: whether it belongs to a word (anything but space and the controls 9 to 13),
# its lower-case form (A-Z only), and a random 64-bit value for the word hash.
_IN_WORD = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 3


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base modulo 2**64 and of its inverse."""
    inverse = pow(_BASE, -1, 2**64)
    with np.errstate(over="ignore"):
        return tuple(
            np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(n - 1, b, np.uint64))))
            for b in (_BASE, inverse)
        )


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finalising mix, one to one)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
        return x ^ (x >> np.uint64(33))


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, lower: bool, in_word: np.ndarray = _IN_WORD
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the index of each row's first word (one more at the end).

    A word is a longest run of characters other than space and the controls 9 to 13, or of
    the bytes that ``in_word`` marks. The hash is the sum of byte value times base**position, taken over all words at once.
    """
    low, high = int(offsets[0]), int(offsets[-1])
    part, bounds = data[low:high], offsets - low
    if not len(part):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = in_word[part]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = bounds[:-1][bounds[:-1] < len(part)]
    begins[at] = inside[at]
    begins = np.flatnonzero(begins)
    first = np.searchsorted(begins, bounds)
    if not len(begins):
        return np.empty(0, np.uint64), first
    up, down = _powers(1 << max(int(len(part) - 1).bit_length(), 20))
    with np.errstate(over="ignore"):
        values = np.where(inside, _VALUE[_LOWER[part] if lower else part], np.uint64(0)) * up[: len(part)]
        return mixed(np.add.reduceat(values, begins) * down[begins]), first


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words than that make one run of all."""
    if not len(words):
        return words
    width = min(size, len(words))
    out = np.full(len(words) - width + 1, np.uint64(width))
    with np.errstate(over="ignore"):
        for i in range(width):
            out = mixed(out * np.uint64(3) + words[i : len(words) - width + 1 + i])
    return out
