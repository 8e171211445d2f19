"""Cells as files in key order, ready for a bulk load into a wide-column store."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrail.operators.cells import CELL_KEY
from tabletrail.session import work_root
from tabletrail.sources.files import write_parquet

SCHEMA = "row_key string, family string, qualifier string, version bigint, value binary"


def write_sorted_cells(cells: DataFrame, path: str, cells_per_file: int = 5_000_000, least_per_file: int = 1_000) -> str:
    """Write one row per cell to a new folder, sorted by key within and across its files.

    Spark samples the keys for ranges of similar size. They are ranges of whole cell keys, so a
    row key with very many cells spreads over several files. Files hold about ``cells_per_file``
    cells, fewer if that gives 16 files to write at once, but not under ``least_per_file``.
    """
    work_root(cells.sparkSession)
    kept = cells.select(*CELL_KEY, "version", "value").checkpoint()  # sampled, then written
    n = kept.count()
    files = max(1, math.ceil(n / cells_per_file), min(16, n // least_per_file))
    return write_parquet(kept.repartitionByRange(files, *CELL_KEY).sortWithinPartitions(*CELL_KEY), path)


def read_sorted_cells(spark: SparkSession, path: str) -> DataFrame:
    """The cells with the number of their ``file`` and their ``position`` in it, both from 1."""
    number = F.regexp_extract("_metadata.file_name", r"^part-([0-9]+)", 1).cast("int") + 1
    rows = spark.read.schema(SCHEMA).parquet(path)
    return rows.select(number.alias("file"), (F.col("_metadata.row_index") + 1).alias("position"), "*")
