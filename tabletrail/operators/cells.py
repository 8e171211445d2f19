"""Versioned wide-column cells: current values, row records, puts and upserts.

A cell is ``(row_key, family, qualifier)``. Its current value is the row with the
highest ``version``; a version tie goes to the later ``batch``, then to the greater
value in byte order. Because that rule is a maximum, applying the same rows twice
changes nothing and the order in which loads arrive does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL_KEY + ["version", "value", "batch"]

# Batch number given to puts that carry none: they rank after every stored batch.
PUT_BATCH = 2147483647


def _winner() -> Column:
    return F.max(F.struct("version", "batch", "value")).alias("w")


def current_cells(cells: DataFrame) -> DataFrame:
    """One row per cell holding its current ``version, value, batch``.

    ``max`` over a struct is aggregated partially in every task before the
    shuffle, so a cell with many versions costs one row per task, and a hot row
    key spreads over tasks by family and qualifier.
    """
    return cells.groupBy(*CELL_KEY).agg(_winner()).select(
        *CELL_KEY, F.col("w.version").alias("version"), F.col("w.value").alias("value"), F.col("w.batch").alias("batch")
    )


def scan_rows(cells: DataFrame) -> DataFrame:
    """One record per row key: ``cells`` maps ``family:qualifier`` to the current value."""
    current = current_cells(cells)
    return current.groupBy("row_key").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.concat_ws(":", "family", "qualifier"), F.col("value")))
        ).alias("cells")
    )


def count_row_keys(cells: DataFrame) -> DataFrame:
    """One row: ``row_count``, the number of distinct row keys (not cells or versions)."""
    return cells.agg(F.count_distinct("row_key").alias("row_count"))


def pairs_to_cells(df: DataFrame, key: Column, value: Column, family: str, qualifier: str, version: int) -> DataFrame:
    """Turn key/value pairs into puts on one column: value text becomes UTF-8 bytes."""
    return df.select(
        key.alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        F.lit(version).cast("bigint").alias("version"),
        F.encode(value, "UTF-8").alias("value"),
    )


def upsert_cells(cells: DataFrame | None, puts: DataFrame) -> DataFrame:
    """Add new cells and replace a cell only by a newer version (see module rule).

    ``cells=None`` is an empty table. Puts without a ``batch`` rank after every
    stored batch, so a put wins a version tie against stored data.
    """
    if "batch" not in puts.columns:
        puts = puts.withColumn("batch", F.lit(PUT_BATCH))
    puts = puts.select(*CELL_COLUMNS)
    rows = puts if cells is None else cells.select(*CELL_COLUMNS).unionByName(puts)
    return current_cells(rows)


def merge_into_current(current: DataFrame, loads: DataFrame) -> DataFrame:
    """:func:`upsert_cells` for a ``current`` table that already holds one row per cell.

    Only the loads are reduced (one winner per cell); the table is then left-joined
    to them, keeping the greater of its row and the load's, and the load cells the
    table lacks are added. When the reduced load is small, adaptive execution
    broadcasts it and the table is scanned twice but never shuffled, so a small load
    costs a scan of the table rather than a shuffle of it.
    """
    if "batch" not in loads.columns:
        loads = loads.withColumn("batch", F.lit(PUT_BATCH))
    winners = current_cells(loads.select(*CELL_COLUMNS))
    incoming = winners.select(*CELL_KEY, F.struct("version", "batch", "value").alias("incoming"))
    stored = current.select(*CELL_COLUMNS)
    best = F.greatest(F.struct("version", "batch", "value"), F.col("incoming"))
    updated = stored.join(incoming, CELL_KEY, "left").select(*CELL_KEY, best.alias("w")).select(
        *CELL_KEY, F.col("w.version").alias("version"), F.col("w.value").alias("value"), F.col("w.batch").alias("batch")
    )
    present = stored.select(*CELL_KEY).join(incoming.select(*CELL_KEY), CELL_KEY, "left_semi")
    added = winners.join(present, CELL_KEY, "left_anti")
    return updated.unionByName(added.select(*updated.columns))


def cell_text_lines(cells: DataFrame) -> DataFrame:
    """One text line per row key: ``row_key<TAB>family:qualifier=value,...``.

    Cells are sorted by family then qualifier; values are decoded as UTF-8. Line breaks
    are written as ``\\n`` and ``\\r``, so that a row key stays on one line.
    """
    current = current_cells(cells)
    per_row = current.groupBy("row_key").agg(
        F.array_sort(F.collect_list(F.struct("family", "qualifier", F.decode("value", "UTF-8").alias("text")))).alias("cs")
    )
    body = F.concat_ws(",", F.transform("cs", lambda c: F.concat(c["family"], F.lit(":"), c["qualifier"], F.lit("="), c["text"])))
    line = F.concat(F.col("row_key"), F.lit("\t"), body)
    for char, shown in (("\n", "\\n"), ("\r", "\\r")):
        line = F.replace(line, F.lit(char), F.lit(shown))
    return per_row.select(line.alias("line"))


def cell_changes(cells: DataFrame) -> DataFrame:
    """Cells that the loads (``batch`` above 0) added to the stored ones or changed, with old and new value.

    Both states come from one aggregation over all versions: the winner among stored rows and
    the winner among all. Applying the result to the stored table gives the merged one.
    """
    row = F.struct("version", "batch", "value")
    both = cells.groupBy(*CELL_KEY).agg(F.max(F.when(F.col("batch") == 0, row)).alias("old"), F.max(row).alias("new"))
    changed = (F.col("old.version") != F.col("new.version")) | (F.col("old.value") != F.col("new.value"))
    return both.where(F.col("old").isNull() | changed).select(
        *CELL_KEY, F.when(F.col("old").isNull(), "added").otherwise("replaced").alias("change"),
        *[F.col(f"{state}.{c}").alias(f"{state}_{c}") for state in ("old", "new") for c in ("version", "value")],
    )
