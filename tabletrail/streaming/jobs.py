"""Streaming jobs over Parquet files as they land in a folder.

Both jobs keep their progress in a checkpoint on shared storage and write through
:class:`EpochTable`, so a stopped job restarts where it stopped without losing or
repeating rows. ``run_until_caught_up`` processes everything present and stops;
the same query started with a processing-time trigger runs continuously.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabletrail.functions.dates import parse_order_date
from tabletrail.operators import cells, parsing, plays
from tabletrail.session import is_dir, persisted, work_root
from tabletrail.sources.tables import SCHEMAS
from tabletrail.streaming.epoch_table import EpochTable

CELL_TABLE_SCHEMA = "row_key string, family string, qualifier string, version bigint, value binary, batch int"
ARTIST_TOTALS_SCHEMA = "artist_id int, total_plays double, play_rows bigint"
MONTH_COUNTS_SCHEMA = "order_year int, order_month int, on_time_orders bigint, late_orders bigint"
LATE_ORDERS_SCHEMA = f"{SCHEMAS['order_headers']}, order_day date, closed_on date"
# Days after the end of a month in which its orders still count as on time.
GRACE_DAYS = 30


def landing_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of table ``table`` arriving under ``folder``.

    When ``<folder>/<table>.parquet`` is a folder, its part files are the stream;
    otherwise the stream is every ``<table>*.parquet`` file landing in ``folder``.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table_folder = f"{folder.rstrip('/')}/{table}.parquet"
    if is_dir(spark, table_folder):
        return reader.parquet(table_folder)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(folder)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_cell_upsert_stream(cell_rows: DataFrame, table_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Apply arriving cell rows to the cell table at ``table_root``.

    Each micro-batch reduces its rows to one winner per cell (highest version,
    then later batch, then greater value) and writes them as an epoch. The winner
    rule is a maximum, so the table's current cells are the maximum over epochs,
    whatever the arrival order; no streaming state is kept, so memory does not
    grow with the number of cells.
    """
    sink = EpochTable(table_root)

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        sink.write_batch(cells.current_cells(batch), epoch_id)

    writer = cell_rows.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def compact_cell_table(spark: SparkSession, table_root: str) -> str | None:
    """Fold every epoch of a streamed cell table into one base of current cells."""
    return EpochTable(table_root).compact(
        spark, CELL_TABLE_SCHEMA, lambda rows: cells.current_cells(rows.drop("epoch")).select(*cells.CELL_COLUMNS)
    )


def compact_artist_totals(spark: SparkSession, table_root: str) -> str | None:
    """Fold every epoch of the artist totals into one base of summed totals."""
    return EpochTable(table_root).compact(
        spark, ARTIST_TOTALS_SCHEMA, lambda rows: rows.groupBy("artist_id").agg(*_added_totals())
    )


def read_cell_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Current version and value of every cell in a streamed cell table."""
    merged = EpochTable(table_root).read_all(spark, CELL_TABLE_SCHEMA)
    return cells.current_cells(merged.drop("epoch")).select("row_key", "family", "qualifier", "version", "value")


def _added_totals() -> list[Column]:
    return [F.sum("total_plays").alias("total_plays"), F.sum("play_rows").alias("play_rows")]


def start_artist_totals_stream(
    play_lines: DataFrame, aliases: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running plays and play rows per canonical artist as play lines arrive.

    Each micro-batch sums its lines per artist id as written, looks up the aliases of
    those ids, and writes what it adds per canonical artist as an epoch. Readers add the
    epochs up. No streaming state is kept, and as the lookup meets one row per id, an
    artist with a large share of the plays costs it no more than another.
    """
    work_root(play_lines.sparkSession)
    # The lookup is fixed for the life of the stream: parse it once, not per micro-batch.
    lookup = aliases.checkpoint(eager=True)
    sink = EpochTable(table_root)

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        written = parsing.parse_play_counts(batch).groupBy("artist_id").agg(
            F.sum("plays").alias("total_plays"), F.count(F.lit(1)).alias("play_rows")
        )
        canonical = plays.canonicalize_ids(written, "artist_id", lookup)
        sink.write_batch(canonical.groupBy("artist_id").agg(*_added_totals()), epoch_id)

    writer = play_lines.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_artist_totals(spark: SparkSession, table_root: str) -> DataFrame:
    """Running totals per artist."""
    return EpochTable(table_root).read_merged(spark, ARTIST_TOTALS_SCHEMA, ["artist_id"], _added_totals())


def with_closing_day(headers: DataFrame) -> DataFrame:
    """Add ``order_day``, the parsed order date, ``closed_on``, the day on which the books of
    its month close, and ``late``, whether the order was recorded on that day (UTC) or later.

    Orders without a readable date belong to no month, so they are never late.
    """
    day = parse_order_date("order_date")
    dated = headers.withColumn("order_day", day)
    closed = F.date_add(F.add_months(F.trunc("order_day", "month"), 1), GRACE_DAYS)
    late = F.unix_seconds("recorded_at") >= F.unix_date("closed_on").cast("bigint") * 86400
    return dated.withColumn("closed_on", closed).withColumn("late", F.coalesce(late, F.lit(False)))


def start_late_orders_stream(
    headers: DataFrame, counts_root: str, late_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Orders per month of the order date as they are recorded, late ones counted and kept apart.

    Every month has a watermark of its own, the day its books close, and the time at which an
    order was recorded is held against it. So the verdict doesn't depend on what else has
    arrived, on the order of files or on where the stream is cut, and late rows are written to
    a table for correction instead of being dropped. Both tables take each micro-batch once,
    also when it is repeated after a stop between the two writes.
    """
    counts, late = EpochTable(counts_root), EpochTable(late_root)

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        with persisted(with_closing_day(batch)) as judged:
            late.write_batch(judged.where("late").drop("late"), epoch_id)
            per_month = judged.groupBy(F.year("order_day").alias("order_year"), F.month("order_day").alias("order_month"))
            counts.write_batch(
                per_month.agg(F.count_if(~F.col("late")).alias("on_time_orders"), F.count_if("late").alias("late_orders")), epoch_id
            )

    writer = headers.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _added_counts() -> list[Column]:
    return [F.sum(c).alias(c) for c in ("on_time_orders", "late_orders")]


def read_month_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """On-time and late orders per month so far; one row without a month for unreadable dates."""
    return EpochTable(counts_root).read_merged(spark, MONTH_COUNTS_SCHEMA, ["order_year", "order_month"], _added_counts())


def compact_month_counts(spark: SparkSession, counts_root: str) -> str | None:
    """Fold every epoch of the month counts into one base."""
    return EpochTable(counts_root).compact(
        spark, MONTH_COUNTS_SCHEMA, lambda rows: rows.groupBy("order_year", "order_month").agg(*_added_counts())
    )


def read_late_orders(spark: SparkSession, late_root: str) -> DataFrame:
    """The late orders so far, each with its parsed date and the day its month closed."""
    return EpochTable(late_root).read_all(spark, LATE_ORDERS_SCHEMA).drop("epoch")
