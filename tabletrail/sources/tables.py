"""Declared schemas of the job inputs and a reader that applies them.

Reading with a declared schema skips inference, fixes column types across files and
lets a changed upstream file fail loudly instead of silently changing a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabletrail.session import path_exists
from tabletrail.sources.files import read_csv

# DDL text, so that the module imports without a running session.
SCHEMAS: dict[str, str] = {
    "order_headers": (
        "order_id bigint, customer_code string, employee_id bigint, order_date string, "
        "ship_city string, ship_country string, freight double, recorded_at timestamp"
    ),
    "order_lines": (
        "order_id bigint, product_id bigint, unit_price string, qty string, discount string"
    ),
    "staff": (
        "employee_id bigint, first_name string, last_name string, title string, city string, "
        "state string, age int, reports_to bigint, hire_date string, notes string"
    ),
    "staff_links": "src bigint, dst bigint, weight int",
    "number_lines": "line_id bigint, line string",
    "car_specs": (
        "car_id bigint, make string, model string, year int, mpg double, displacement double, "
        "hp int, torque int, CRatio double, RARatio double, CarbBarrells int, NoOfSpeed int, "
        "length double, width double, weight int, automatic int"
    ),
    "passengers": (
        "passenger_id bigint, Pclass int, Survived int, Name string, Gender string, Age double, "
        "SibSp int, Parch int, Ticket string, Fare double, Cabin string, Embarked string"
    ),
    "map_points": "point_id bigint, X double, Y double",
    "rating_lines": "line_id bigint, line string",
    "play_lines": "line_id bigint, line string",
    "alias_lines": "line_id bigint, line string",
    "cell_versions": (
        "row_key string, family string, qualifier string, version bigint, value binary, batch int"
    ),
}


# Tables of codes and numbers. No field of theirs holds a line break, so large CSV
# files of them are read in splits.
ONE_LINE_ROWS = ("order_lines", "staff_links", "map_points")


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under the input folder ``base``."""
    return f"{base.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, base: str, name: str, multiline: bool | None = None) -> DataFrame:
    """Read one input table from ``base`` with its declared schema.

    The table is ``<name>.parquet`` (a file or a folder of part files) or, when
    there is none, ``<name>.csv`` with a header row, read with the same declared
    schema. ``multiline`` says whether quoted CSV fields may have line breaks; by default
    they may in all tables with free text. Pass ``False`` to read a large file without any
    in splits.
    """
    parquet = table_path(base, name)
    if not path_exists(spark, parquet) and path_exists(spark, table_path(base, name, "csv")):
        multiline = name not in ONE_LINE_ROWS if multiline is None else multiline
        return read_csv(spark, table_path(base, name, "csv"), SCHEMAS[name], multiline=multiline)
    return spark.read.schema(SCHEMAS[name]).parquet(parquet)
