"""Order queries against their reference SQL, plus cases the tests build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tabletrail.functions.dates import parse_order_date, parse_slash_date
from tabletrail.operators import sales
from tabletrail.plans import orders
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (orders.order_dates_parsed, orders.ORDER_DATES_PARSED_SQL),
    (orders.order_input_counts, orders.ORDER_INPUT_COUNTS_SQL),
    (orders.order_line_net_price, orders.ORDER_LINE_NET_PRICE_SQL),
    (orders.order_line_quarantine, orders.ORDER_LINE_QUARANTINE_SQL),
    (orders.order_lines_with_country, orders.ORDER_LINES_WITH_COUNTRY_SQL),
    (orders.order_totals, orders.ORDER_TOTALS_SQL),
    (orders.orders_with_totals, orders.ORDERS_WITH_TOTALS_SQL),
    (orders.orders_missing_total, orders.ORDERS_MISSING_TOTAL_SQL),
    (orders.orphan_order_lines, orders.ORPHAN_ORDER_LINES_SQL),
    (orders.sales_by_month, orders.SALES_BY_MONTH_SQL),
    (orders.sales_by_customer_year, orders.SALES_BY_CUSTOMER_YEAR_SQL),
    (orders.mean_order_by_customer_year, orders.MEAN_ORDER_BY_CUSTOMER_YEAR_SQL),
    (orders.mean_order_by_customer, orders.MEAN_ORDER_BY_CUSTOMER_SQL),
    (orders.order_sales_report, orders.ORDER_SALES_REPORT_SQL),
    (orders.discount_by_country, orders.DISCOUNT_BY_COUNTRY_SQL),
    (orders.country_sales_parquet_export, orders.DISCOUNT_BY_COUNTRY_SQL),
    (orders.top_customers_by_orders, orders.TOP_CUSTOMERS_BY_ORDERS_SQL),
    (orders.top_countries_by_orders, orders.TOP_COUNTRIES_BY_ORDERS_SQL),
    (orders.late_recorded_orders, orders.LATE_RECORDED_ORDERS_SQL),
    (orders.order_line_reject_summary, orders.ORDER_LINE_REJECT_SUMMARY_SQL),
    (orders.orders_per_employee, orders.ORDERS_PER_EMPLOYEE_SQL),
    (orders.sales_by_product, orders.SALES_BY_PRODUCT_SQL),
    (orders.net_revenue_by_country, orders.NET_REVENUE_BY_COUNTRY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    got = rows_of_spark(query(spark, base))
    want = rows_of_duck(duck(base), sql)
    assert_same_rows(got, want)


def test_ordered_reports_keep_order(spark, sf001):
    got = rows_of_spark(orders.discount_by_country(spark, sf001))
    want = rows_of_duck(duck(sf001), orders.DISCOUNT_BY_COUNTRY_SQL)
    assert [r[0] for r in got] == [r[0] for r in want]
    got = rows_of_spark(orders.mean_order_by_customer(spark, sf001))
    want = rows_of_duck(duck(sf001), orders.MEAN_ORDER_BY_CUSTOMER_SQL)
    assert [r[0] for r in got] == [r[0] for r in want]


def test_order_date_forms(spark):
    # Hand-typed dates, some invalid on purpose, made up for the test.
    df = spark.createDataFrame(
        [("7/2/96",), ("7/2/01",), ("7/2/1996",), ("2/30/96",), ("13/1/01",), ("",), (" 7/4/98",),
         ("1999-11-24",), ("N/A",), (None,), ("2/29/00",), ("12/31/49",), ("1/1/50",)],
        "d string",
    )
    got = [r[0] for r in df.select(parse_order_date("d")).collect()]
    assert got == [
        dt.date(1996, 7, 2), dt.date(2001, 7, 2), dt.date(1996, 7, 2), None, None, None, dt.date(1998, 7, 4),
        dt.date(1999, 11, 24), None, None, dt.date(2000, 2, 29), dt.date(2049, 12, 31), dt.date(1950, 1, 1),
    ]


def test_slash_date_century(spark):
    df = spark.createDataFrame([("7/2/96",), ("7/2/01",), ("7/2/1996",), ("2/30/96",), ("x",)], "d string")
    got = [r[0] for r in df.select(parse_slash_date("d", 1950)).collect()]
    assert got == [dt.date(1996, 7, 2), dt.date(2001, 7, 2), dt.date(1996, 7, 2), None, None]


def test_net_price_and_discount_small_case(spark):
    # Dirty price, quantity and discount text made up for the test.
    lines = spark.createDataFrame(
        [(1, 1, "10", "3", "0.1"), (1, 2, " 10.00 ", "3", "0.10"), (2, 3, "$10", "3", "0"), (2, 4, "10", "1.5", "0"),
         (3, 5, "10,5", "2", "0"), (3, 6, None, "1", "0"), (4, 7, "2.5", "4", "5%")],
        "order_id bigint, product_id bigint, unit_price string, qty string, discount string",
    )
    got = {r.product_id: r.order_price for r in sales.line_net_price(lines).collect()}
    assert got == {1: 27.0, 2: 27.0, 3: None, 4: None, 5: None, 6: None, 7: None}
    totals = {r.order_id: r.total for r in sales.order_totals(lines).collect()}
    assert totals == {1: 54.0, 2: None, 3: None, 4: None}
    bad = {r.product_id: r.bad_field for r in sales.quarantine_flags(lines).collect()}
    assert bad == {1: None, 2: None, 3: "unit_price", 4: "qty", 5: "unit_price", 6: "unit_price", 7: "discount"}


def test_sums_are_exact(spark):
    # 0.1 * 3 summed ten times is 3 exactly in decimals but not in doubles.
    lines = spark.createDataFrame(
        [(1, i, "0.1", "3", "0") for i in range(10)],
        "order_id bigint, product_id bigint, unit_price string, qty string, discount string",
    )
    typed = sales.order_totals_exact(lines).collect()[0]
    assert typed.total.exact == Decimal(3) and typed.total.beyond is None


def test_export_refuses_existing_folder(spark, sf0001, tmp_path):
    out = str(tmp_path / "country_sales")
    orders.country_sales_export_job(spark, sf0001, out)
    with pytest.raises(Exception):
        orders.country_sales_export_job(spark, sf0001, out)


def test_report_job_rerun_replaces(spark, sf0001, tmp_path):
    out = str(tmp_path / "report")
    first = orders.order_sales_report_job(spark, sf0001, out)
    n = first.table.count()
    second = orders.order_sales_report_job(spark, sf0001, out)
    assert second.table.count() == n
    assert second.metrics["lines_read"] >= second.metrics["unreadable_lines"] > 0
    assert second.reports["top_customers"].count() <= 5
    assert second.reports["sales_by_month"].where(F.col("order_year").isNull()).count() <= 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_meet_the_rank_law(spark, request, which):
    base = request.getfixturevalue(which)
    totals = sorted(
        r[0] for r in duck(base).execute(orders.ORDER_TOTALS_SQL.replace("SELECT order_id, CAST", "SELECT CAST")).fetchall()
        if r[0] is not None
    )
    n = len(totals)
    got = {r.q: r.value for r in orders.order_total_quantiles(spark, base).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        below = sum(t < v for t in totals)
        at_most = sum(t <= v for t in totals)
        assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n, (q, v, below, at_most, n)


def test_discount_report_counts_its_inputs(spark, sf0001):
    job = orders.discount_report_job(spark, sf0001)
    job.table.collect()
    assert job.metrics["order_headers"] == spark.read.parquet(f"{sf0001}/order_headers.parquet").count()
    assert job.metrics["order_lines"] == spark.read.parquet(f"{sf0001}/order_lines.parquet").count()
    assert spark.catalog.tableExists("order_headers") and spark.catalog.tableExists("order_lines")


def test_quarantine_complements_net_price(spark):
    lines = spark.createDataFrame(
        [(1, 1, "10", "3", "0.1"), (1, 2, "123456789012345678", "1", "0"),
         (2, 3, "5.5", "99999999999", "0"), (2, 4, "1", "2", None), (3, 5, "2", "2", "0.25")],
        "order_id bigint, product_id bigint, unit_price string, qty string, discount string",
    )
    priced = {r.product_id for r in sales.line_net_price(lines).collect() if r.order_price is not None}
    flagged = {r.product_id: r.bad_field for r in sales.quarantine_flags(lines).collect() if r.bad_field}
    assert priced == {1, 2, 3, 5} and flagged == {4: "discount"}
    assert priced.isdisjoint(flagged) and priced | set(flagged) == {1, 2, 3, 4, 5}


from hypothesis import given, settings
from hypothesis import strategies as st


def _expected_date(m: int, d: int, y: int):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 13), st.integers(0, 32), st.integers(1930, 2069), st.sampled_from(["short", "long", "iso"])),
                min_size=1, max_size=20))
def test_order_dates_follow_the_calendar(spark, parts):
    texts, want = [], []
    for m, d, y, form in parts:
        if form == "short":
            texts.append(f"{m}/{d}/{y % 100:02d}")
            want.append(_expected_date(m, d, (1900 if y % 100 >= 50 else 2000) + y % 100))
        elif form == "long":
            texts.append(f"{m}/{d}/{y}")
            want.append(_expected_date(m, d, y))
        else:
            texts.append(f"{y}-{m:02d}-{d:02d}")
            want.append(_expected_date(m, d, y))
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    assert [r[0] for r in df.select(parse_order_date("d")).collect()] == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_order_header_profile(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r.column_name: r for r in orders.order_header_profile(spark, base).collect()}
    con = duck(base)
    exact = {r[0]: r[1:] for r in con.execute(orders.ORDER_HEADER_NULLS_SQL).fetchall()}
    assert {c: (r.rows, r.nulls, r.blanks) for c, r in got.items()} == exact
    for column, distinct in con.execute(orders.ORDER_HEADER_DISTINCT_SQL).fetchall():
        assert abs(got[column].approx_distinct - distinct) <= max(2, 0.1 * distinct), column


def test_long_and_fine_amounts_count(spark):
    lines = spark.createDataFrame(
        [(1, 1, "1.23456", "1", "0"), (2, 1, "12345678901234", "1", "0"), (3, 1, "1", "12345678901", "0.12345")],
        "order_id bigint, product_id bigint, unit_price string, qty string, discount string",
    )
    got = {r.order_id: r.total for r in sales.order_totals(lines).collect()}
    assert got == pytest.approx({1: 1.23456, 2: 12345678901234.0, 3: 12345678901 * 0.87655})


_NUMBERS = st.from_regex(r"[0-9]{1,25}(\.[0-9]{1,20})?", fullmatch=True) | st.sampled_from(["1.2345", "123456789012345", "0.00001"])
_RATES = st.from_regex(r"0\.[0-9]{1,18}", fullmatch=True) | st.sampled_from(["0", "0.1233", "1.5", "0.1234567"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(_NUMBERS, st.from_regex("[0-9]{1,14}", fullmatch=True), _RATES), min_size=1, max_size=20))
def test_net_prices_equal_exact_arithmetic(spark, parts):
    lines = spark.createDataFrame(
        [(i % 3, i, *p) for i, p in enumerate(parts)],
        "order_id bigint, product_id bigint, unit_price string, qty string, discount string",
    )
    with localcontext(prec=120):
        exact = [Decimal(p) * Decimal(q) * (1 - Decimal(d)) for p, q, d in parts]
        totals = {k: float(sum(exact[k::3])) for k in range(min(3, len(parts)))}
    got = {r.product_id: r.order_price for r in sales.line_net_price(lines).collect()}
    for i, (numbers, value) in enumerate(zip(parts, exact)):
        digits = sum(len(n.replace(".", "")) for n in numbers)
        assert got[i] == (float(value) if digits < 38 else pytest.approx(float(value), rel=1e-14)), numbers
    scale = sum(abs(float(v)) for v in exact)
    assert {r.order_id: r.total for r in sales.order_totals(lines).collect()} == pytest.approx(totals, rel=1e-14, abs=1e-14 * scale)
    assert sales.quarantine_flags(lines).where("bad_field is not null").isEmpty()
