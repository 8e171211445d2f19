"""A cell table kept in hash buckets on shared storage.

Every write adds a numbered folder that holds only the buckets it changed; the newest
complete folder with a bucket has that bucket's current cells. A small load therefore
rewrites a few buckets and leaves the files of all others alone. A write counts only
once Spark's commit marker (``_SUCCESS``) is in its folder, so a stopped job leaves the
table as it was, and the rerun writes the next number. Nothing is ever overwritten.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrail.operators.cells import CELL_COLUMNS, CELL_KEY, merge_into_current
from tabletrail.session import list_dirs, path_exists
from tabletrail.sources.files import write_partitioned
from tabletrail.sources.tables import SCHEMAS

_BUCKETS, _WRITE, _BUCKET = "buckets=", "write=", "bucket="


def _numbers(names: Iterable[str], prefix: str) -> list[int]:
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())


class CellTable:
    """A versioned-cell table under ``root``.

    ``buckets`` is the number of buckets of a new table; choose it so that a bucket fits a
    few tasks. An existing table keeps its own number.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        known = _numbers(list_dirs(spark, root), _BUCKETS)
        self.buckets = known[0] if known else buckets
        self.root = f"{root.rstrip('/')}/{_BUCKETS}{self.buckets}"

    def _folder(self, n: int) -> str:
        return f"{self.root}/{_WRITE}{n:08d}"

    def _complete(self) -> list[int]:
        writes = _numbers(list_dirs(self.spark, self.root), _WRITE)
        return [n for n in writes if path_exists(self.spark, f"{self._folder(n)}/_SUCCESS")]

    def _current(self) -> dict[int, str]:
        """The folder that holds each bucket's current cells."""
        found = {}
        for n in self._complete():
            for bucket in _numbers(list_dirs(self.spark, self._folder(n)), _BUCKET):
                found[bucket] = f"{self._folder(n)}/{_BUCKET}{bucket}"
        return found

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], SCHEMAS["cell_versions"]).select(*CELL_COLUMNS)
        return self.spark.read.schema(SCHEMAS["cell_versions"]).parquet(*folders).select(*CELL_COLUMNS)

    def _bucket(self) -> Column:
        # By the whole cell key, so that a row key with many cells spreads over the buckets.
        return F.pmod(F.xxhash64(*CELL_KEY), F.lit(self.buckets)).cast("int").alias("bucket")

    def _write(self, cells: DataFrame) -> None:
        writes = _numbers(list_dirs(self.spark, self.root), _WRITE)
        write_partitioned(cells.select(*CELL_COLUMNS, self._bucket()), self._folder(writes[-1] + 1 if writes else 0), ["bucket"])

    def exists(self) -> bool:
        """Whether the table has a complete write."""
        return bool(self._complete())

    def read(self) -> DataFrame:
        """The current cells, one row each."""
        if not self.exists():
            raise FileNotFoundError(f"no cell table at {self.root}")
        return self._read(list(self._current().values()))

    def create_if_absent(self, initial: DataFrame) -> bool:
        """Write ``initial`` (one row per cell) as the first content unless the table exists."""
        if self.exists():
            return False
        self._write(initial)
        return True

    def merge(self, loads: DataFrame) -> DataFrame:
        """Upsert ``loads`` and return the table read back; only buckets with a loaded cell are read and written."""
        touched = {r.bucket for r in loads.select(self._bucket()).distinct().collect()}  # at most ``buckets`` rows
        if touched:
            stored = self._read([folder for bucket, folder in self._current().items() if bucket in touched])
            self._write(merge_into_current(stored, loads))
        return self.read()
