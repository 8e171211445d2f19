"""Run a whole job from the command line.

    python -m tabletrail JOB --input IN [--output OUT]
    spark-submit --py-files tabletrail.zip tabletrail/__main__.py JOB --input IN [--output OUT]

``IN`` is the folder holding the input tables (or, for the numeric-file jobs, the
file itself); ``OUT`` is where jobs that write put their outputs. The job's main
table is shown and its metrics printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from tabletrail.plans import cars, cells, numbers, orders, passengers, planning, points, ratings, staff
from tabletrail.plans import music

# Jobs taking (spark, input) and those taking (spark, input, output).
INPUT_JOBS = {
    "discount_report": orders.discount_report_job,
    "numeric_file_profile": numbers.numeric_file_profile_job,
    "number_file_sum": numbers.number_file_sum_job,
    "staff_directory": staff.staff_directory_job,
    "mpg_regression": cars.mpg_regression_job,
    "survival_tree": passengers.survival_tree_job,
    "point_clustering": points.point_clustering_job,
    "movie_rating_als": ratings.movie_rating_als_job,
    "artist_play_als": music.artist_play_als_job,
}
OUTPUT_JOBS = {
    "order_sales_report": orders.order_sales_report_job,
    "country_sales_export": orders.country_sales_export_job,
    "car_specs_export": cars.car_specs_export_job,
    "cell_upsert": cells.cell_upsert_job,
    "staff_cells_load": cells.staff_cells_load_job,
    "cell_text_export": cells.cell_text_export_job,
    "cell_sorted_files": cells.cell_sorted_files_job,
    "sales_trend": orders.sales_trend_job,
    "product_demand_forecast": planning.product_demand_job,
    "team_sales_report": planning.team_sales_job,
    "similar_artists": music.similar_artists_job,
}


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job, show its table and print its metrics."""
    parser = argparse.ArgumentParser(prog="tabletrail", description="Run a tabletrail job.")
    parser.add_argument("job", choices=sorted({*INPUT_JOBS, *OUTPUT_JOBS}))
    parser.add_argument("--input", required=True, help="input folder (or file for the numeric-file jobs)")
    parser.add_argument("--output", help="output location, required by jobs that write")
    parser.add_argument("--rows", type=int, default=20, help="rows of the result to show")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"tabletrail-{args.job}")
    if not SparkConf().contains("spark.ui.enabled"):
        # A batch job needs no web UI; a submitter who wants one sets spark.ui.enabled.
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    if args.job in OUTPUT_JOBS:
        if not args.output:
            parser.error(f"{args.job} needs --output")
        result = OUTPUT_JOBS[args.job](spark, args.input, args.output)
    else:
        result = INPUT_JOBS[args.job](spark, args.input)
    result.table.show(args.rows, truncate=False)
    for name, value in result.metrics.items():
        print(f"{name}: {getattr(value, 'get', value)}")
    for name, location in result.outputs.items():
        print(f"wrote {name}: {location}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
