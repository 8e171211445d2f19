"""Output folders that are never overwritten.

A job writes each run into a new ``run-<time>-<id>`` folder under its output
location and, as its last step, a ``_committed`` marker inside it. The newest
committed run is the current output, so a rerun replaces what readers see
without removing anything an earlier run wrote, and a run stopped before its
marker is simply never current. Spark skips names starting with ``_`` when it
reads a folder, so the marker never mixes with data.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

from tabletrail.session import list_dirs, path_exists

MARKER = "_committed"


def new_run_folder(root: str) -> str:
    """A fresh run folder under ``root``; names sort in start order."""
    return f"{root.rstrip('/')}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, run_folder: str) -> None:
    """Mark a run complete; written last, after every output of the run."""
    spark.createDataFrame([(1,)], "committed int").coalesce(1).write.mode("errorifexists").json(
        f"{run_folder}/{MARKER}"
    )


def is_committed(spark: SparkSession, run_folder: str) -> bool:
    """Whether the run wrote its commit marker."""
    return path_exists(spark, f"{run_folder}/{MARKER}/_SUCCESS")


def latest_committed(spark: SparkSession, root: str) -> str | None:
    """The newest committed run folder under ``root``, or None."""
    runs = [n for n in list_dirs(spark, root) if n.startswith("run-")]
    for name in sorted(runs, reverse=True):
        folder = f"{root.rstrip('/')}/{name}"
        if is_committed(spark, folder):
            return folder
    return None
