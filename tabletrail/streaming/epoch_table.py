"""An upsert table fed by ``foreachBatch``: one folder of rows per micro-batch.

Micro-batch ``n`` writes its rows to a new ``epoch=n/attempt=<id>`` folder. When
Spark replays a batch after a failure, the replay writes nothing if an attempt of
that epoch already completed (a replay reads the same input offsets), and readers
take exactly one completed attempt per epoch: together with the query checkpoint
this gives each input row exactly one effect, and nothing is overwritten or
removed. Readers combine the epochs per key (latest epoch, or an associative
merge), which is an upsert without rewriting the table on every batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tabletrail.session import list_dirs, path_exists
from tabletrail.sources import runs

# Folder of compacted bases; Spark skips names starting with "_" when reading.
_BASES = "_bases"


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, the values of its row with the highest ``epoch``."""
    values = [c for c in rows.columns if c not in keys and c != "epoch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{v}").alias(v) for v in values])


class EpochTable:
    """Rows written per micro-batch under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _completed_attempts(self, spark: SparkSession) -> dict[int, str]:
        """For each epoch with a completed attempt, the path of its first one."""
        chosen = {}
        for epoch_dir in list_dirs(spark, self.root):
            if not epoch_dir.startswith("epoch="):
                continue
            folder = f"{self.root}/{epoch_dir}"
            for attempt in list_dirs(spark, folder):
                if attempt.startswith("attempt=") and path_exists(spark, f"{folder}/{attempt}/_SUCCESS"):
                    chosen[int(epoch_dir[len("epoch="):])] = f"{folder}/{attempt}"
                    break
        return chosen

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """``foreachBatch`` callback: write the batch's rows as an attempt of its epoch,
        unless an earlier attempt of the same epoch completed."""
        spark = batch.sparkSession
        folder = f"{self.root}/epoch={epoch_id}"
        for attempt in list_dirs(spark, folder):
            if attempt.startswith("attempt=") and path_exists(spark, f"{folder}/{attempt}/_SUCCESS"):
                return
        batch.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex}")

    def _base(self, spark: SparkSession) -> tuple[str | None, int]:
        """The newest committed compaction and the last epoch it covers (-1 if none)."""
        base = runs.latest_committed(spark, f"{self.root}/{_BASES}")
        if base is None:
            return None, -1
        return base, int(spark.read.json(f"{base}/covered").first()["covered"])

    def _read(self, spark: SparkSession, schema: str, chosen: dict[int, str]) -> DataFrame:
        base, covered = self._base(spark)
        parts = []
        if base is not None:
            parts.append(spark.read.schema(f"{schema}, epoch bigint").parquet(f"{base}/rows"))
        paths = [p for e, p in sorted(chosen.items()) if e > covered]
        if paths:
            rows = spark.read.schema(f"{schema}, epoch bigint, attempt string").option("basePath", self.root)
            parts.append(rows.parquet(*paths).drop("attempt"))
        if not parts:
            return spark.createDataFrame([], f"{schema}, epoch bigint")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_all(self, spark: SparkSession, schema: str) -> DataFrame:
        """Every row of the newest compaction and of one completed attempt per later
        epoch, with its ``epoch`` (empty before the first batch)."""
        return self._read(spark, schema, self._completed_attempts(spark))

    def compact(self, spark: SparkSession, schema: str, reduce: Callable[[DataFrame], DataFrame]) -> str | None:
        """Write ``reduce`` of everything written so far as a new committed base.

        ``reduce`` takes the rows (with ``epoch``) and returns rows of the same
        schema, for example the current row per key. The base records the last
        epoch it covers; readers then skip those epochs, so read cost stops
        growing with the number of micro-batches. Nothing is removed; old epochs
        and bases are left for the storage's lifecycle rules.
        """
        chosen = self._completed_attempts(spark)
        if not chosen:
            return None
        covered = max(chosen)
        folder = runs.new_run_folder(f"{self.root}/{_BASES}")
        reduced = reduce(self._read(spark, schema, chosen)).drop("epoch")
        reduced.withColumn("epoch", F.lit(covered).cast("bigint")).write.mode("errorifexists").parquet(f"{folder}/rows")
        spark.createDataFrame([(covered,)], "covered bigint").coalesce(1).write.mode("errorifexists").json(
            f"{folder}/covered"
        )
        runs.commit(spark, folder)
        return folder

    def read_latest(self, spark: SparkSession, schema: str, keys: Sequence[str]) -> DataFrame:
        """For each key, the row from the latest epoch that wrote it."""
        return latest_per_key(self.read_all(spark, schema), keys)

    def read_merged(self, spark: SparkSession, schema: str, keys: Sequence[str], merge: Sequence[Column]) -> DataFrame:
        """For each key, an associative merge (``merge`` aggregates) over all epochs."""
        return self.read_all(spark, schema).groupBy(*keys).agg(*merge)
