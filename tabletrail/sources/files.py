"""Text, CSV and Parquet readers and writers.

Writers always name their mode. CSV is written and read so that it round-trips:
no trimming of blanks, an explicit null marker distinct from the empty string, and
a declared schema on the way back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker written for null in CSV, so that null and "" stay distinct.
CSV_NULL = "\\N"


def _replace_texts(df: DataFrame, pattern: str, by: str) -> DataFrame:
    texts = {f.name for f in df.schema if isinstance(f.dataType, T.StringType)}
    columns = [(c, F.col("`" + c.replace("`", "``") + "`")) for c in df.columns]
    return df.select([F.regexp_replace(v, pattern, by).alias(c) if c in texts else v for c, v in columns])


def from_values(spark: SparkSession, values: Sequence[Any], schema: str | T.StructType) -> DataFrame:
    """Distribute literal values (one tuple or scalar per row) as a DataFrame."""
    rows = [v if isinstance(v, (tuple, list)) else (v,) for v in values]
    return spark.createDataFrame(rows, schema)


def from_records(spark: SparkSession, records: Sequence[dict[str, Any]], schema: str | T.StructType) -> DataFrame:
    """Turn records (dicts keyed by field name) into a typed DataFrame."""
    st = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in st.fields) for r in records], st)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, in a ``value`` column.

    Every line is data (there is no header). Any Hadoop URI works; on a cluster the
    path must be on shared storage.
    """
    return spark.read.text(path)


def read_csv(
    spark: SparkSession, path: str, schema: str | T.StructType | None = None, multiline: bool = False
) -> DataFrame:
    """Read CSV with a header. Without a schema every column is a string.

    ``multiline`` allows quoted values with line breaks; each file is then read by
    one task, which suits folders of many part files such as :func:`write_csv` makes.
    """
    reader = spark.read.option("header", True).option("nullValue", CSV_NULL).option("multiLine", multiline)
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if schema is not None:
        reader = reader.schema(schema)
    return _replace_texts(reader.csv(path), r"^\\(\\+N)\z", "$1")


# How characters that would end a line, and the backslash itself, stand in one-line CSV.
_ONE_LINE = (("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r"))


def _with_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with a change made to every string column."""
    return df.select([change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name for f in df.schema])


def _one_line_options(io: DataFrameReader | DataFrameWriter) -> DataFrameReader | DataFrameWriter:
    io = io.option("header", True).option("nullValue", CSV_NULL).option("emptyValue", "").option("escape", '"')
    return io.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)


def write_csv_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write CSV with a header and every record on one line, for :func:`read_csv_lines`.

    Line breaks in texts become ``\\n`` and ``\\r`` and backslashes ``\\s``; a null is ``\\N``.
    """
    def encoded(c: Column) -> Column:
        for char, shown in _ONE_LINE:
            c = F.replace(c, F.lit(char), F.lit(shown))
        return c

    _one_line_options(_with_texts(df, encoded).write.mode(mode)).option("quoteAll", True).csv(path)
    return path


def read_csv_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read what :func:`write_csv_lines` wrote. As no record spans lines, a large file is read by many tasks."""
    def decoded(c: Column) -> Column:
        for char, shown in reversed(_ONE_LINE):
            c = F.replace(c, F.lit(shown), F.lit(char))
        return c

    return _with_texts(_one_line_options(spark.read.schema(schema)).csv(path), decoded)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header and inferred column types (costs an extra scan)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_parquet(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """Read Parquet, recovering partition columns from folder names."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write CSV with a header so that a read with :func:`read_csv` gives the rows back.

    A text that looks like the null marker gets one more backslash, which the read removes.
    """
    (
        _replace_texts(df, r"^(\\+N)\z", r"\\$1")
        .write.mode(mode)
        .option("header", True)
        .option("nullValue", CSV_NULL)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write Parquet; the default mode refuses an existing path."""
    df.write.mode(mode).parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "errorifexists") -> str:
    """Write Parquet partitioned by columns, one folder per value (null included).

    Rows are gathered by value first, so that a folder has few files; a large value is split.
    """
    df.hint("rebalance", *by).write.mode(mode).partitionBy(*by).parquet(path)
    return path


def write_text(df: DataFrame, path: str, col: str = "line", compression: str | None = None, mode: str = "errorifexists") -> str:
    """Write one line per row from a string column, optionally compressed."""
    writer = df.select(F.col(col).alias("value")).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
    return path


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword, then run SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
