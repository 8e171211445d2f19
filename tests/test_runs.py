"""Outputs are versioned, never overwritten: runs, model fits and stream epochs."""

from __future__ import annotations

import os

from pyspark.ml.regression import LinearRegression, LinearRegressionModel

from tabletrail.operators import models
from tabletrail.sources import runs
from tabletrail.streaming.epoch_table import EpochTable


def test_newest_committed_run_is_current(spark, tmp_path):
    root = str(tmp_path / "out")
    first = runs.new_run_folder(root)
    spark.range(3).write.parquet(f"{first}/t")
    runs.commit(spark, first)
    stopped = runs.new_run_folder(root)
    spark.range(5).write.parquet(f"{stopped}/t")  # a run that stopped before its commit
    assert runs.latest_committed(spark, root) == first
    second = runs.new_run_folder(root)
    spark.range(7).write.parquet(f"{second}/t")
    runs.commit(spark, second)
    assert runs.latest_committed(spark, root) == second
    assert os.path.isdir(first) and os.path.isdir(stopped)
    assert spark.read.parquet(f"{runs.latest_committed(spark, root)}/t").count() == 7


def test_replayed_epoch_writes_nothing(spark, tmp_path):
    table = EpochTable(str(tmp_path / "epochs"))
    batch = spark.createDataFrame([(1, 2.0)], "k int, v double")
    table.write_batch(batch, 0)
    table.write_batch(spark.createDataFrame([(1, 9.0)], "k int, v double"), 0)  # replay of epoch 0
    table.write_batch(spark.createDataFrame([(2, 3.0)], "k int, v double"), 1)
    rows = sorted(tuple(r) for r in table.read_all(spark, "k int, v double").collect())
    assert rows == [(1, 2.0, 0), (2, 3.0, 1)]
    assert len(os.listdir(tmp_path / "epochs" / "epoch=0")) == 1
    latest = {r.k: r.v for r in table.read_latest(spark, "k int, v double", ["k"]).collect()}
    assert latest == {1: 2.0, 2: 3.0}


def test_model_is_saved_once_and_reused(spark, tmp_path):
    df = models.assemble_features(spark.createDataFrame([(float(i), 2.0 * i) for i in range(20)], "x double, y double"), ["x"])
    path = str(tmp_path / "model")
    os.makedirs(os.path.join(path, "run-00000000000000000000-stopped"))  # a fit that never committed
    est = LinearRegression(featuresCol="features", labelCol="y")
    first, run = models.fit_or_load(est, df, path, LinearRegressionModel)
    again, run_again = models.fit_or_load(est, df, path, LinearRegressionModel)
    assert run == run_again and runs.is_committed(spark, run)
    assert list(again.coefficients) == list(first.coefficients)
    assert os.path.isdir(os.path.join(path, "run-00000000000000000000-stopped"))


def test_compaction_keeps_results_and_skips_covered_epochs(spark, tmp_path):
    from tabletrail.streaming import jobs

    root = str(tmp_path / "totals")
    table = EpochTable(root)
    schema = "artist_id int, total_plays double, play_rows bigint"
    table.write_batch(spark.createDataFrame([(1, 5.0, 1), (2, 1.0, 1)], schema), 0)
    table.write_batch(spark.createDataFrame([(1, 7.0, 2)], schema), 1)
    before = sorted(tuple(r) for r in jobs.read_artist_totals(spark, root).collect())
    assert jobs.compact_artist_totals(spark, root) is not None
    table.write_batch(spark.createDataFrame([(1, 99.0, 9)], schema), 1)  # replay of a covered epoch: skipped
    assert sorted(tuple(r) for r in jobs.read_artist_totals(spark, root).collect()) == before
    table.write_batch(spark.createDataFrame([(2, 4.0, 2)], schema), 2)
    after = {r.artist_id: (r.total_plays, r.play_rows) for r in jobs.read_artist_totals(spark, root).collect()}
    assert after == {1: (12.0, 3), 2: (5.0, 3)}  # epochs add up
    assert table.read_all(spark, schema).count() == 3  # two compacted rows and one later epoch


def test_cell_stream_compaction(spark, sf0001, tmp_path):
    from tabletrail.plans import cells as cell_plans
    from tabletrail.streaming import jobs
    from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    stream = jobs.landing_stream(spark, sf0001, "cell_versions", files_per_batch=1)
    jobs.run_until_caught_up(jobs.start_cell_upsert_stream(stream, table, checkpoint))
    jobs.compact_cell_table(spark, table)
    assert_same_rows(rows_of_spark(jobs.read_cell_table(spark, table)), rows_of_duck(duck(sf0001), cell_plans.CELL_UPSERT_SQL))
