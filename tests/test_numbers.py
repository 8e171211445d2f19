"""Numeric-file parsing against reference SQL and small cases built here."""

from __future__ import annotations

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabletrail.functions.text import split_fields, split_quoted
from tabletrail.operators import parsing, stats
from tabletrail.plans import numbers
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (numbers.line_tokens, numbers.LINE_TOKENS_SQL),
    (numbers.quoted_tokens, numbers.QUOTED_TOKENS_SQL),
    (numbers.int_rows, numbers.INT_ROWS_SQL),
    (numbers.int_row_rejects, numbers.INT_ROW_REJECTS_SQL),
    (numbers.int_values, numbers.INT_VALUES_SQL),
    (numbers.int_value_stats, numbers.INT_VALUE_STATS_SQL),
    (numbers.int_row_sum_stats, numbers.INT_ROW_SUM_STATS_SQL),
    (numbers.numeric_file_profile, numbers.NUMERIC_FILE_PROFILE_SQL),
    (numbers.number_file_sum, numbers.NUMBER_FILE_SUM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(query(spark, base)), rows_of_duck(duck(base), sql))


# Ten lines made up for the test, seven of them malformed on purpose.
TEN_LINES = ['1,2,3', '"4","5"', '-1,+2', '6,x', '7, 8', '9,', '"1,000",2', '2147483648', '1.5', '']


def _lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts, 1)), "line_id bigint, line string")


def test_ten_line_file(spark):
    lines = _lines(spark, TEN_LINES)
    kept = {r.line_id: r.numbers for r in parsing.int_rows(lines).collect()}
    assert kept == {1: [1, 2, 3], 2: [4, 5], 3: [-1, 2]}
    assert parsing.count_rejects(lines).first().rejected_lines == 7
    p = parsing.numeric_profile(lines).first()
    assert (p.lines_read, p.lines_kept, p.lines_rejected) == (10, 3, 7)
    assert p.value_count == 7 and p.value_sum == 16.0
    assert p.value_mean == pytest.approx(2.285714, abs=1e-6)
    assert p.value_stdev == pytest.approx(1.829464, abs=1e-6)
    assert p.line_sum_mean == pytest.approx(5.333333, abs=1e-6)
    assert p.line_sum_stdev == pytest.approx(3.299832, abs=1e-6)
    values = parsing.explode_numbers(parsing.int_rows(lines))
    s = stats.value_stats(values, "value").first()
    assert (s["count"], s.total) == (7, 16.0)


def test_empty_input_statistics(spark):
    p = parsing.numeric_profile(_lines(spark, ["x", "1.5"])).first()
    assert (p.lines_read, p.lines_kept, p.value_count, p.value_sum) == (2, 0, 0, 0.0)
    assert p.value_mean is None and p.line_sum_max is None


def test_split_fields_java_semantics(spark):
    df = spark.createDataFrame([("1,2,,",), (",,,",), ("",), (",,1,,",), ('"a,b",c',)], "s string")
    got = [r[0] for r in df.select(split_fields("s")).collect()]
    assert got == [["1", "2"], [], [""], ["", "", "1"], ['"a', 'b"', "c"]]
    kept = [r[0] for r in df.select(split_fields("s", drop_trailing=False)).collect()]
    assert kept[0] == ["1", "2", "", ""]


def test_token_sum_counts_bad_tokens(spark):
    lines = _lines(spark, ["1, 2.5,x", "NaN,1e3,", '"3"'])
    r = parsing.token_sum(lines).first()
    assert (r.token_count, r.bad_token_count, r.total) == (7, 3, 1006.5)


# Fields may hold commas, which the writer quotes; doubled quotes are outside the token grammar.
tokens = st.text(alphabet=st.sampled_from(list("ab1 -+.x,")), max_size=5)


@settings(max_examples=120, deadline=None)
@given(st.lists(st.lists(tokens, min_size=1, max_size=6), min_size=1, max_size=8))
def test_quoted_split_matches_python_csv(spark, rows):
    texts = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
        texts.append(buf.getvalue())
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(split_quoted("s")).collect()]
    want = [next(csv.reader([t])) if t else [""] for t in texts]
    assert got == want


def _java_split(text: str) -> list[str]:
    """Java's String.split(",") as a plain-Python model (test-only)."""
    if text == "":
        return [""]
    parts = text.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=80, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list('a1 ",')), max_size=8), min_size=1, max_size=10))
def test_split_fields_matches_java_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(split_fields("s")).collect()] == [_java_split(t) for t in texts]


# Text made up for these tests: quotes within a line, and line breaks inside fields.
def test_commas_inside_quotes_anywhere_do_not_split(spark):
    df = spark.createDataFrame([('5, "1,000",7',), ('"a,b",c',), ('x"y,z',)], "line string")
    got = [r[0] for r in df.select(split_quoted("line")).collect()]
    assert got == [["5", ' "1,000"', "7"], ["a,b", "c"], ['x"y', "z"]]


def test_line_breaks_are_part_of_a_field(spark):
    df = spark.createDataFrame([(1, "1 2 3\r"), (2, "1 2 3 x\ry"), (3, "1 2 3")], "line_id bigint, line string")
    assert {r.line_id for r in parsing.parse_play_counts(df).collect()} == {2, 3}
