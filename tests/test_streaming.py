"""Streaming jobs: arrival in several files, restarts, no lost or repeated rows."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabletrail.plans import cells as cell_plans
from tabletrail.plans import streams
from tabletrail.streaming import jobs
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cell_stream_matches_batch_upsert(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(streams.cell_upsert_stream(spark, base)), rows_of_duck(duck(base), cell_plans.CELL_UPSERT_SQL))


def test_cells_arrive_batch_by_batch_with_restart(spark, sf0001, tmp_path):
    rows = spark.read.parquet(os.path.join(sf0001, "cell_versions.parquet"))
    landing = str(tmp_path / "landing")
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    batches = sorted(r.batch for r in rows.select("batch").distinct().collect())
    os.makedirs(landing)
    for i, b in enumerate(batches):
        arrow = pa.Table.from_pandas(rows.where(F.col("batch") == b).toPandas(), preserve_index=False)
        pq.write_table(arrow, f"{landing}/cell_versions-{i:03d}.parquet")
        # Each arrival is picked up by a fresh start of the job, as after a stop.
        stream = jobs.landing_stream(spark, landing, "cell_versions", files_per_batch=1)
        jobs.run_until_caught_up(jobs.start_cell_upsert_stream(stream, table, checkpoint))
    got = rows_of_spark(jobs.read_cell_table(spark, table))
    assert_same_rows(got, rows_of_duck(duck(sf0001), cell_plans.CELL_UPSERT_SQL))
    epochs = [d for d in os.listdir(table) if d.startswith("epoch=")]
    assert len(epochs) == len(batches)
