"""File round trips: CSV, partitioned Parquet, text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabletrail.operators import cells
from tabletrail.plans import cars
from tabletrail.sources import files
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_csv_roundtrip_is_exact(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(cars.car_specs_csv_roundtrip(spark, base), 15), rows_of_duck(duck(base), cars.CAR_SPECS_ROUNDTRIP_SQL, 15))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_partitioned_export_reads_back(spark, request, which):
    base = request.getfixturevalue(which)
    back = cars.car_specs_export(spark, base)
    assert back.columns == cars.CAR_COLUMNS
    assert_same_rows(rows_of_spark(back, 15), rows_of_duck(duck(base), cars.CAR_SPECS_ROUNDTRIP_SQL, 15))


def test_export_twice_gives_same_folders(spark, sf0001, tmp_path):
    out = str(tmp_path / "export")
    a = rows_of_spark(cars.car_specs_export_job(spark, sf0001, out).table)
    job = cars.car_specs_export_job(spark, sf0001, out)
    assert sorted(rows_of_spark(job.table), key=repr) == sorted(a, key=repr)
    assert job.metrics["rows_read"] == len(a)
    csv_back = files.read_csv(spark, job.outputs["csv"], cars.SCHEMAS["car_specs"])
    assert csv_back.count() == len(a)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cars_of_year(spark, request, which):
    base = request.getfixturevalue(which)
    df = cars.cars_of_year(spark, base)
    assert_same_rows(rows_of_spark(df, 15), rows_of_duck(duck(base), cars.CARS_OF_YEAR_SQL, 15))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2012" in plan


def test_csv_keeps_blanks_empty_and_null(spark, tmp_path):
    rows = [(1, "  padded ", ""), (2, None, 'quote " and, comma'), (3, "line\nbreak", "x")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    out = files.write_csv(df, str(tmp_path / "csv"))
    back = sorted(files.read_csv(spark, out, "id bigint, a string, b string", multiline=True).collect())
    assert [tuple(r) for r in back] == rows


def test_text_writer_compresses(spark, tmp_path):
    df = spark.createDataFrame([("a\tb",), ("c",)], "line string")
    out = files.write_text(df, str(tmp_path / "t"), compression="snappy")
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["a\tb", "c"]


def test_run_sql_registers_views(spark):
    df = spark.createDataFrame([(1, "WA"), (2, "OR")], "id int, State string")
    out = files.run_sql(spark, "SELECT id FROM people WHERE State = 'WA'", people=df)
    assert [r.id for r in out.collect()] == [1]


def test_read_lines_treats_every_line_as_data(spark, tmp_path):
    path = tmp_path / "lines.txt"
    path.write_text("header,like\n1,2\n\n3\n")
    assert [r.value for r in files.read_lines(spark, str(path)).collect()] == ["header,like", "1,2", "", "3"]


def test_numeric_jobs_read_text_files(spark, tmp_path):
    from tabletrail.plans import numbers

    path = tmp_path / "numbers.csv"
    path.write_text('1,2,3\n"4","5"\n6,x\n\n')
    profile = numbers.numeric_file_profile_job(spark, str(path)).table.first()
    assert (profile.lines_read, profile.lines_kept, profile.lines_rejected, profile.value_sum) == (4, 2, 2, 15.0)
    total = numbers.number_file_sum_job(spark, str(path)).table.first()
    assert (total.token_count, total.bad_token_count, total.total) == (8, 2, 21.0)


def test_command_line_runs_a_job(spark, sf0001, tmp_path, capsys):
    from tabletrail.__main__ import main

    assert main(["country_sales_export", "--input", sf0001, "--output", str(tmp_path / "out"), "--rows", "3"]) == 0
    assert "wrote country_sales" in capsys.readouterr().out


def test_inferred_csv_types(spark, tmp_path):
    path = tmp_path / "cars.csv"
    path.write_text("year,mpg,make\n2012,30.5,Corsa\n2013,,Arvo\n")
    df = files.read_csv_inferred(spark, str(path))
    assert dict(df.dtypes) == {"year": "int", "mpg": "double", "make": "string"}
    assert [tuple(r) for r in df.collect()] == [(2012, 30.5, "Corsa"), (2013, None, "Arvo")]


def test_jobs_read_csv_tables(spark, sf0001, tmp_path):
    from tabletrail.plans import orders
    from tabletrail.sources.tables import read_table

    base = str(tmp_path / "csv_in")
    for name in ("order_headers", "order_lines"):
        files.write_csv(read_table(spark, sf0001, name), f"{base}/{name}.csv")
    from_csv = rows_of_spark(orders.country_sales_export_job(spark, base, str(tmp_path / "a")).table)
    from_parquet = rows_of_spark(orders.country_sales_export_job(spark, sf0001, str(tmp_path / "b")).table)
    assert sorted(from_csv, key=repr) == sorted(from_parquet, key=repr)


def test_csv_orders_keep_line_breaks_in_city_names(spark, tmp_path):
    from tabletrail.sources.tables import SCHEMAS, read_table

    # A made-up order whose city has a line break.
    rows = [(1, "A", 2, "1996-07-04", "Rio\nde Janeiro", "Brazil", 1.5, None), (2, "B", 2, "1996-07-05", "Lyon", "France", 2.5, None)]
    files.write_csv(spark.createDataFrame(rows, SCHEMAS["order_headers"]), str(tmp_path / "order_headers.csv"))
    assert sorted(tuple(r) for r in read_table(spark, str(tmp_path), "order_headers").collect()) == rows
    assert read_table(spark, str(tmp_path), "order_headers", multiline=False).count() == 3


def test_every_command_line_job_runs(spark, sf0001, tmp_path, capsys):
    from tabletrail.__main__ import INPUT_JOBS, OUTPUT_JOBS, main

    for job in sorted(INPUT_JOBS):
        source = f"{sf0001}/number_lines.parquet" if job in ("numeric_file_profile", "number_file_sum") else sf0001
        assert main([job, "--input", source, "--rows", "1"]) == 0
    for job in sorted(OUTPUT_JOBS):
        assert main([job, "--input", sf0001, "--output", str(tmp_path / job), "--rows", "1"]) == 0
    assert "wrote" in capsys.readouterr().out


def test_command_line_requires_an_output_for_writing_jobs(spark, sf0001):
    from tabletrail.__main__ import main

    with pytest.raises(SystemExit):
        main(["cell_text_export", "--input", sf0001])
    with pytest.raises(SystemExit):
        main(["no_such_job", "--input", sf0001])


def test_text_like_the_null_marker_and_line_breaks_survive(spark, tmp_path):
    # Texts made up for the test.
    rows = [(1, "\\N"), (2, "\\\\N"), (3, None), (4, ""), (5, "N")]
    path = files.write_csv(spark.createDataFrame(rows, "id int, t string"), str(tmp_path / "csv"))
    assert sorted(tuple(r) for r in files.read_csv(spark, path, "id int, t string").collect()) == rows
    cell = spark.createDataFrame([("r", "cf", "q", 1, b"a\nb\rc", 0)], "row_key string, family string, qualifier string, version bigint, value binary, batch int")
    assert [r.line for r in cells.cell_text_lines(cell).collect()] == ["r\tcf:q=a\\nb\\rc"]
