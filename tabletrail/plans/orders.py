"""Order reporting jobs and queries over ``order_headers`` and ``order_lines``.

Inputs arrive as text: prices, quantities and discounts are validated and turned
into exact amounts (see :mod:`tabletrail.operators.sales`), order dates are parsed
from several hand-typed forms, and ship countries are normalized for grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window, functions as F
from pyspark.sql import types as T

from tabletrail.functions.dates import parse_order_date
from tabletrail.functions.money import as_double, sum_amounts
from tabletrail.functions.text import normalized_label
from tabletrail.operators import baskets, sales, stats
from tabletrail.operators.relational import sort_ascending
from tabletrail.plans.results import JobResult
from tabletrail.session import new_work_dir
from tabletrail.sources import runs
from tabletrail.sources.files import read_csv_lines, read_parquet, run_sql, write_parquet, write_partitioned
from tabletrail.sources.tables import SCHEMAS, read_table


# --- reference SQL (DuckDB, tables registered as views under their names) ---------

# Decimals wide enough for ordinary lines; the jobs also take longer numbers.
TYPED_ORDER_LINES_SQL = r"""
typed_lines AS (
  SELECT order_id, product_id,
    CASE WHEN regexp_full_match(trim(unit_price), '[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trim(unit_price) AS DECIMAL(20,6)) END AS price,
    CASE WHEN regexp_full_match(trim(qty), '[0-9]+')
         THEN TRY_CAST(trim(qty) AS DECIMAL(12,0)) END AS quantity,
    CASE WHEN regexp_full_match(trim(discount), '[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trim(discount) AS DECIMAL(8,6)) END AS discount_rate
  FROM order_lines),
order_totals_exact AS (
  SELECT order_id, SUM(price * quantity * (1 - discount_rate)) AS total
  FROM typed_lines GROUP BY order_id)
"""

PARSED_ORDER_DATES_SQL = r"""
date_parts AS (
  SELECT order_id, trim(order_date) AS t FROM order_headers),
date_fields AS (
  SELECT order_id,
    CASE WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
           THEN TRY_CAST(split_part(t, '/', 3) AS INT)
                + CASE WHEN TRY_CAST(split_part(t, '/', 3) AS INT) < 50 THEN 2000 ELSE 1900 END
         WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(split_part(t, '/', 3) AS INT)
         WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(split_part(t, '-', 1) AS INT) END AS y,
    CASE WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2,4}') THEN TRY_CAST(split_part(t, '/', 1) AS INT)
         WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(split_part(t, '-', 2) AS INT) END AS m,
    CASE WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2,4}') THEN TRY_CAST(split_part(t, '/', 2) AS INT)
         WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(split_part(t, '-', 3) AS INT) END AS d
  FROM date_parts),
parsed_dates AS (
  SELECT h.order_id,
    TRY_CAST(printf('%04d-%02d-%02d', f.y, f.m, f.d) AS DATE) AS parsed_date
  FROM order_headers h LEFT JOIN date_fields f USING (order_id))
"""

ORDER_DATES_PARSED_SQL = f"""
WITH {PARSED_ORDER_DATES_SQL.strip()}
SELECT order_id, parsed_date AS order_date,
       CAST(year(parsed_date) AS INT) AS order_year, CAST(month(parsed_date) AS INT) AS order_month
FROM parsed_dates
"""

ORDER_INPUT_COUNTS_SQL = """
SELECT 'order_headers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM order_headers
UNION ALL
SELECT 'order_lines', CAST(count(*) AS BIGINT) FROM order_lines
"""

ORDER_LINE_NET_PRICE_SQL = f"""
WITH {TYPED_ORDER_LINES_SQL.strip()}
SELECT order_id, product_id, CAST(price * quantity * (1 - discount_rate) AS DOUBLE) AS order_price
FROM typed_lines
"""

ORDER_LINE_QUARANTINE_SQL = r"""
WITH typed AS (
  SELECT order_id, product_id, unit_price, qty, discount,
    CASE WHEN regexp_full_match(trim(unit_price), '[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trim(unit_price) AS DECIMAL(20,6)) END AS price,
    CASE WHEN regexp_full_match(trim(qty), '[0-9]+')
         THEN TRY_CAST(trim(qty) AS DECIMAL(12,0)) END AS quantity,
    CASE WHEN regexp_full_match(trim(discount), '[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trim(discount) AS DECIMAL(8,6)) END AS discount_rate
  FROM order_lines)
SELECT order_id, product_id, unit_price, qty, discount,
  CASE WHEN price IS NULL THEN 'unit_price' WHEN quantity IS NULL THEN 'qty'
       WHEN discount_rate IS NULL THEN 'discount' END AS bad_field
FROM typed
WHERE price IS NULL OR quantity IS NULL OR discount_rate IS NULL
"""

ORDER_LINES_WITH_COUNTRY_SQL = """
SELECT l.order_id, h.ship_country, l.unit_price, l.qty, l.discount
FROM order_lines l JOIN order_headers h ON l.order_id = h.order_id
"""

ORDER_TOTALS_SQL = f"""
WITH {TYPED_ORDER_LINES_SQL.strip()}
SELECT order_id, CAST(total AS DOUBLE) AS total FROM order_totals_exact
"""

ORDERS_WITH_TOTALS_SQL = f"""
WITH {TYPED_ORDER_LINES_SQL.strip()}
SELECT h.order_id, h.customer_code, h.order_date, h.ship_country, CAST(t.total AS DOUBLE) AS total
FROM order_headers h JOIN order_totals_exact t ON h.order_id = t.order_id
"""

ORDERS_MISSING_TOTAL_SQL = f"""
WITH {TYPED_ORDER_LINES_SQL.strip()}
SELECT h.order_id, h.customer_code
FROM order_headers h JOIN order_totals_exact t ON h.order_id = t.order_id
WHERE t.total IS NULL
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS line_count
FROM order_lines
WHERE order_id NOT IN (SELECT order_id FROM order_headers)
GROUP BY order_id
"""

SALES_BY_MONTH_SQL = f"""
WITH {TYPED_ORDER_LINES_SQL.strip()}, {PARSED_ORDER_DATES_SQL.strip()}
SELECT CAST(year(d.parsed_date) AS INT) AS order_year, CAST(month(d.parsed_date) AS INT) AS order_month,
       CAST(SUM(t.total) AS DOUBLE) AS total_sales
FROM order_totals_exact t JOIN order_headers h ON h.order_id = t.order_id
JOIN parsed_dates d ON d.order_id = h.order_id
GROUP BY 1, 2
"""

SALES_BY_CUSTOMER_YEAR_SQL = f"""
WITH {TYPED_ORDER_LINES_SQL.strip()}, {PARSED_ORDER_DATES_SQL.strip()}
SELECT h.customer_code, CAST(year(d.parsed_date) AS INT) AS order_year,
       CAST(SUM(t.total) AS DOUBLE) AS total_sales
FROM order_totals_exact t JOIN order_headers h ON h.order_id = t.order_id
JOIN parsed_dates d ON d.order_id = h.order_id
GROUP BY 1, 2
"""

MEAN_ORDER_BY_CUSTOMER_YEAR_SQL = f"""
WITH {TYPED_ORDER_LINES_SQL.strip()}, {PARSED_ORDER_DATES_SQL.strip()}
SELECT h.customer_code, CAST(year(d.parsed_date) AS INT) AS order_year,
       CAST(SUM(t.total) AS DOUBLE) / count(t.total) AS avg_total
FROM order_totals_exact t JOIN order_headers h ON h.order_id = t.order_id
JOIN parsed_dates d ON d.order_id = h.order_id
GROUP BY 1, 2
"""

MEAN_ORDER_BY_CUSTOMER_SQL = f"""
WITH {TYPED_ORDER_LINES_SQL.strip()}
SELECT h.customer_code, CAST(SUM(t.total) AS DOUBLE) / count(t.total) AS avg_total
FROM order_totals_exact t JOIN order_headers h ON h.order_id = t.order_id
GROUP BY 1
ORDER BY avg_total DESC NULLS LAST, customer_code ASC NULLS LAST
"""

ORDER_SALES_REPORT_SQL = f"""
WITH {TYPED_ORDER_LINES_SQL.strip()}
SELECT h.customer_code, CAST(SUM(t.total) AS DOUBLE) / count(t.total) AS avg_order_total
FROM order_totals_exact t JOIN order_headers h ON h.order_id = t.order_id
GROUP BY 1
"""

DISCOUNT_BY_COUNTRY_SQL = f"""
WITH {TYPED_ORDER_LINES_SQL.strip()}
SELECT lower(trim(h.ship_country)) AS ship_country,
       CAST(SUM(l.price * l.quantity * l.discount_rate) AS DOUBLE) AS product_sales
FROM typed_lines l JOIN order_headers h ON l.order_id = h.order_id
GROUP BY 1
ORDER BY product_sales DESC NULLS LAST, ship_country ASC NULLS LAST
"""

TOP_CUSTOMERS_BY_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY order_count DESC, customer_code ASC NULLS LAST) AS INT) AS rank,
       customer_code, order_count
FROM (SELECT customer_code, CAST(count(*) AS BIGINT) AS order_count FROM order_headers GROUP BY 1)
ORDER BY order_count DESC, customer_code ASC NULLS LAST
LIMIT 5
"""

TOP_COUNTRIES_BY_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY order_count DESC, ship_country ASC NULLS LAST) AS INT) AS rank,
       ship_country, order_count
FROM (SELECT lower(trim(ship_country)) AS ship_country, CAST(count(*) AS BIGINT) AS order_count
      FROM order_headers GROUP BY 1)
ORDER BY order_count DESC, ship_country ASC NULLS LAST
LIMIT 5
"""

# Spark SQL of the discount report, run over headers and the discount of each line as views.
DISCOUNT_BY_COUNTRY_SPARK_SQL = """
WITH per_order AS (
  SELECT order_id, sum(given.exact) AS exact, sum(given.beyond) AS beyond FROM order_lines GROUP BY order_id),
per_country AS (
  SELECT lower(trim(h.ship_country)) AS ship_country, sum(p.exact) AS exact, sum(p.beyond) AS beyond
  FROM per_order p JOIN order_headers h ON p.order_id = h.order_id
  GROUP BY lower(trim(h.ship_country)))
SELECT ship_country,
       CASE WHEN beyond IS NULL THEN CAST(exact AS DOUBLE) ELSE coalesce(CAST(exact AS DOUBLE), 0) + beyond END AS product_sales
FROM per_country
ORDER BY product_sales DESC NULLS LAST, ship_country ASC NULLS LAST
"""


# --- whole jobs ----------------------------------------------------------------------


def order_sales_report_job(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Raw order headers and lines to order totals, period and customer reports.

    Reads both tables with their declared schemas, counts lines with an unreadable
    price, quantity or discount while computing order totals, writes the joined
    order totals once and builds every report from that written table, writes the
    reports (top five customers and countries by order count, sales by month and
    by customer and year) and the per-customer mean order total as Parquet.

    All outputs of a run go to a new run folder under ``output_dir``, committed
    last (see :mod:`tabletrail.sources.runs`): a rerun, also after a stop,
    replaces the current output instead of appending to it, and removes nothing.
    """
    headers = read_table(spark, input_dir, "order_headers")
    lines = read_table(spark, input_dir, "order_lines")

    checked = Observation("order_lines_checked")
    flagged = sales.quarantine_flags(lines).observe(
        checked,
        F.count(F.lit(1)).alias("lines_read"),
        F.count(F.col("bad_field")).alias("unreadable_lines"),
    )
    run = runs.new_run_folder(output_dir)
    totals_path = write_parquet(
        sales.orders_with_totals(headers, flagged.drop("bad_field")).select(
            "order_id", "customer_code", "order_date", "ship_country", "total", as_double("total").alias("order_total")
        ),
        f"{run}/order_totals",
    )
    totals = read_parquet(spark, totals_path)

    table_path = write_parquet(
        totals.groupBy("customer_code").agg(
            (as_double(sum_amounts("total")) / F.count("order_total")).alias("avg_order_total")
        ),
        f"{run}/mean_order_by_customer",
    )
    built = {
        "top_customers": sales.top_by_count(headers, F.col("customer_code"), "customer_code", 5),
        "top_countries": sales.top_by_count(headers, normalized_label("ship_country"), "ship_country", 5),
        "sales_by_month": sales.sales_by_month(totals),
        "sales_by_customer_year": sales.sales_by_customer_year(totals),
    }
    outputs = {"run": run, "order_totals": totals_path, "mean_order_by_customer": table_path}
    for name, report in built.items():
        outputs[name] = write_parquet(report, f"{run}/reports/{name}")
    runs.commit(spark, run)
    return JobResult(
        table=read_parquet(spark, table_path),
        metrics=dict(checked.get),
        reports={name: read_parquet(spark, outputs[name]) for name in built},
        outputs=outputs,
    )


def country_sales_export_job(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Orders and lines to a per-country discount table written as Parquet.

    Text fields are cast explicitly before any arithmetic. The write refuses an
    existing folder; the returned table is read back from what was written.
    """
    headers = read_table(spark, input_dir, "order_headers")
    lines = read_table(spark, input_dir, "order_lines")
    write_parquet(sales.sales_by_country(headers, lines), output_dir, mode="errorifexists")
    return JobResult(table=read_parquet(spark, output_dir), outputs={"country_sales": output_dir})


def discount_report_job(spark: SparkSession, input_dir: str) -> JobResult:
    """Discount given away per ship country, written in SQL over named views.

    Both inputs are read with declared schemas, counted (a count reads no
    columns) and registered for the SQL, the lines with the discount of each.
    """
    headers = read_table(spark, input_dir, "order_headers")
    lines = read_table(spark, input_dir, "order_lines")
    counts = {"order_headers": headers.count(), "order_lines": lines.count()}
    discounts = sales.typed_lines(lines).select("order_id", sales.discount_amount().alias("given"))
    table = run_sql(spark, DISCOUNT_BY_COUNTRY_SPARK_SQL, order_headers=headers, order_lines=discounts)
    return JobResult(table=table, metrics=counts)


# --- named queries: (spark, base) -> DataFrame ----------------------------------------


def order_dates_parsed(spark: SparkSession, base: str) -> DataFrame:
    """Order date text turned into a date, with year and month."""
    d = parse_order_date("order_date")
    return read_table(spark, base, "order_headers").select(
        "order_id", d.alias("order_date"), F.year(d).alias("order_year"), F.month(d).alias("order_month")
    )


def order_input_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the two order inputs as read, repeats included."""
    def count_of(name: str) -> DataFrame:
        return read_table(spark, base, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )

    return count_of("order_headers").unionByName(count_of("order_lines"))


def order_line_net_price(spark: SparkSession, base: str) -> DataFrame:
    """Net price of every order line."""
    return sales.line_net_price(read_table(spark, base, "order_lines"))


def order_line_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Order lines with an unreadable field, written apart from the clean ones.

    One pass tags every line and writes it under ``status=clean`` or
    ``status=quarantine``; the quarantined partition is read back.
    """
    out = new_work_dir(spark, "order_line_quarantine")
    flagged = sales.quarantine_flags(read_table(spark, base, "order_lines"))
    flagged.withColumn(
        "status", F.when(F.col("bad_field").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    ).write.mode("errorifexists").partitionBy("status").parquet(out)
    return (
        spark.read.schema(T.StructType([*flagged.schema.fields, T.StructField("status", T.StringType())])).parquet(out)
        .where(F.col("status") == "quarantine")
        .select("order_id", "product_id", "unit_price", "qty", "discount", "bad_field")
    )


def order_lines_with_country(spark: SparkSession, base: str) -> DataFrame:
    """Each order line with its order's ship country, fields as stored."""
    return sales.order_lines_with_country(read_table(spark, base, "order_headers"), read_table(spark, base, "order_lines"))


def order_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total net price per order id found in the lines."""
    return sales.order_totals(read_table(spark, base, "order_lines"))


def orders_with_totals(spark: SparkSession, base: str) -> DataFrame:
    """Order headers joined to their totals; orders without lines vanish."""
    joined = sales.orders_with_totals(
        read_table(spark, base, "order_headers"), read_table(spark, base, "order_lines")
    )
    return joined.select(
        "order_id", "customer_code", "order_date", "ship_country", as_double("total").alias("total")
    )


def orders_missing_total(spark: SparkSession, base: str) -> DataFrame:
    """Orders that have lines but no usable total."""
    return sales.orders_missing_total(read_table(spark, base, "order_headers"), read_table(spark, base, "order_lines"))


def orphan_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Order ids in the lines with no header, with their line counts."""
    return sales.orphan_order_lines(read_table(spark, base, "order_headers"), read_table(spark, base, "order_lines"))


def _orders_totals(spark: SparkSession, base: str) -> DataFrame:
    return sales.orders_with_totals(read_table(spark, base, "order_headers"), read_table(spark, base, "order_lines"))


def sales_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Sum of order totals per calendar year and month of the order date."""
    return sales.sales_by_month(_orders_totals(spark, base))


def sales_by_customer_year(spark: SparkSession, base: str) -> DataFrame:
    """Sum of order totals per customer and order year."""
    return sales.sales_by_customer_year(_orders_totals(spark, base))


def mean_order_by_customer_year(spark: SparkSession, base: str) -> DataFrame:
    """Mean order total per customer and order year, over orders."""
    return sales.mean_order_by_customer_year(_orders_totals(spark, base))


def mean_order_by_customer(spark: SparkSession, base: str) -> DataFrame:
    """Mean order total per customer, highest first."""
    return sales.mean_order_by_customer(_orders_totals(spark, base))


def order_total_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals."""
    return sales.order_total_quantiles(read_table(spark, base, "order_lines"), [0.5, 0.9, 0.99])


def discount_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Discount given away per ship country, largest first (SQL over named views)."""
    return discount_report_job(spark, base).table


def country_sales_parquet_export(spark: SparkSession, base: str) -> DataFrame:
    """Per-country discount table written as Parquet to a new folder and read back."""
    return country_sales_export_job(spark, base, new_work_dir(spark, "country_sales_parquet_export")).table


def order_sales_report(spark: SparkSession, base: str) -> DataFrame:
    """The per-customer mean order total table written by the order report job."""
    return order_sales_report_job(spark, base, new_work_dir(spark, "order_sales_report")).table


def top_customers_by_orders(spark: SparkSession, base: str) -> DataFrame:
    """The five customers with the most orders."""
    return sales.top_by_count(read_table(spark, base, "order_headers"), F.col("customer_code"), "customer_code", 5)


def top_countries_by_orders(spark: SparkSession, base: str) -> DataFrame:
    """The five normalized ship countries with the most orders."""
    return sales.top_by_count(
        read_table(spark, base, "order_headers"), normalized_label("ship_country"), "ship_country", 5
    )


# --- data-quality and staff reports ---------------------------------------------------------

LATE_AFTER_DAYS = 30

LATE_RECORDED_ORDERS_SQL = f"""
WITH {PARSED_ORDER_DATES_SQL.strip()},
lags AS (
  SELECT d.parsed_date,
         CAST(floor(epoch(h.recorded_at) / 86400) AS BIGINT) - (d.parsed_date - DATE '1970-01-01') AS lag_days
  FROM order_headers h JOIN parsed_dates d ON h.order_id = d.order_id
  WHERE d.parsed_date IS NOT NULL)
SELECT CAST(year(parsed_date) AS INT) AS order_year, CAST(month(parsed_date) AS INT) AS order_month,
       CAST(count(*) AS BIGINT) AS orders, CAST(count(*) FILTER (WHERE lag_days >= {LATE_AFTER_DAYS}) AS BIGINT) AS late_orders,
       CAST(max(lag_days) AS INT) AS max_lag_days
FROM lags GROUP BY 1, 2
"""

ORDER_LINE_REJECT_SUMMARY_SQL = f"""
WITH q AS ({ORDER_LINE_QUARANTINE_SQL.strip()})
SELECT bad_field, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM order_lines) AS share_of_lines
FROM q GROUP BY bad_field
"""

ORDERS_PER_EMPLOYEE_SQL = f"""
WITH {TYPED_ORDER_LINES_SQL.strip()},
per_employee AS (
  SELECT h.employee_id, CAST(count(*) AS BIGINT) AS order_count, CAST(SUM(t.total) AS DOUBLE) AS total_sales
  FROM order_headers h LEFT JOIN order_totals_exact t ON h.order_id = t.order_id
  GROUP BY h.employee_id)
SELECT e.employee_id, s.first_name, s.last_name, e.order_count, e.total_sales
FROM per_employee e LEFT JOIN staff s ON e.employee_id = s.employee_id
"""


def late_recorded_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders per month of the parsed order date, with how many were recorded 30 or
    more days after it and the longest such lag.

    Lag is counted in whole UTC days between the order date and the day the row
    was recorded, independent of the session time zone. Orders whose date cannot
    be parsed are left out.
    """
    headers = read_table(spark, base, "order_headers")
    d = parse_order_date("order_date")
    lagged = headers.select(
        d.alias("order_date"),
        (F.floor(F.unix_seconds("recorded_at") / 86400) - F.unix_date(d)).cast("bigint").alias("lag_days"),
    ).where(F.col("order_date").isNotNull())
    return lagged.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("lag_days") >= LATE_AFTER_DAYS).alias("late_orders"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def order_line_reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Unreadable order lines per first bad field, with their share of all lines.

    One pass: every line is tagged and counted, so the share needs no second scan.
    """
    flagged = sales.quarantine_flags(read_table(spark, base, "order_lines"))

    counts = flagged.groupBy("bad_field").agg(F.count(F.lit(1)).alias("line_count"))
    total = F.sum("line_count").over(Window.partitionBy())
    return counts.select(
        "bad_field", "line_count", (F.col("line_count") / total).alias("share_of_lines")
    ).where(F.col("bad_field").isNotNull())


def orders_per_employee(spark: SparkSession, base: str) -> DataFrame:
    """Orders handled and sales per employee, with the employee's name.

    Orders are counted per employee before the staff lookup, so an employee who
    handles a large share of the orders is one aggregated row in the join. Orders
    without lines count with no sales; orders without an employee form one group.
    """
    headers = read_table(spark, base, "order_headers")
    totals = sales.order_totals_exact(read_table(spark, base, "order_lines"))
    per_employee = headers.select("order_id", "employee_id").join(totals, "order_id", "left").groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("order_count"), as_double(sum_amounts("total")).alias("total_sales")
    )
    staff = read_table(spark, base, "staff").select("employee_id", "first_name", "last_name")
    return per_employee.join(staff, "employee_id", "left").select(
        "employee_id", "first_name", "last_name", "order_count", "total_sales"
    )


SALES_BY_PRODUCT_SQL = f"""
WITH {TYPED_ORDER_LINES_SQL.strip()}
SELECT product_id, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(price * quantity * (1 - discount_rate)) AS DOUBLE) AS net_sales
FROM typed_lines GROUP BY product_id
"""


def sales_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Lines, readable units and exact net sales per product.

    Every line counts in ``line_count``; ``units`` sums readable quantities and
    ``net_sales`` the net prices of fully readable lines (null when there are
    none). The aggregation is partial in every task, so a product holding a large
    share of the lines is combined before the shuffle.
    """
    t = sales.typed_lines(read_table(spark, base, "order_lines"))
    return t.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("quantity").try_cast("decimal(28,0)")).try_cast("bigint").alias("units"),
        as_double(sum_amounts(sales.net_amount())).alias("net_sales"),
    )


NET_REVENUE_BY_COUNTRY_SQL = f"""
WITH {TYPED_ORDER_LINES_SQL.strip()}
SELECT lower(trim(h.ship_country)) AS ship_country,
       CAST(SUM(l.price * l.quantity * (1 - l.discount_rate)) AS DOUBLE) AS net_revenue
FROM typed_lines l JOIN order_headers h ON l.order_id = h.order_id
GROUP BY 1
ORDER BY net_revenue DESC NULLS LAST, ship_country ASC NULLS LAST
"""


def net_revenue_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Net revenue per normalized ship country, largest first, beside the discount
    report's money given away."""
    return sales.revenue_by_country(read_table(spark, base, "order_headers"), read_table(spark, base, "order_lines"))


# Exact null and blank counts per column of the headers, to check the profile.
ORDER_HEADER_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    + (f"CAST(count(*) FILTER (WHERE trim({c}) = '') AS BIGINT)" if t == "string" else "CAST(0 AS BIGINT)")
    + " AS blanks FROM order_headers"
    for c, t in (x.strip().split(" ") for x in SCHEMAS["order_headers"].split(","))
)

# Exact distinct values per column of the headers, to check the estimates.
ORDER_HEADER_DISTINCT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS exact_distinct FROM order_headers"
    for c, _ in (x.strip().split(" ") for x in SCHEMAS["order_headers"].split(","))
)


def order_header_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, nulls, blank text and approximate distinct values of every order-header
    column as read, to check a load of dirty input in one pass."""
    return stats.column_profile(read_table(spark, base, "order_headers"))


# --- trends, customers and baskets ----------------------------------------------------------

SALES_TREND_SQL = f"""
WITH {TYPED_ORDER_LINES_SQL.strip()}, {PARSED_ORDER_DATES_SQL.strip()},
months AS (
  SELECT CAST(year(d.parsed_date) AS INT) AS order_year, CAST(month(d.parsed_date) AS INT) AS order_month, SUM(t.total) AS sales
  FROM order_totals_exact t JOIN parsed_dates d ON d.order_id = t.order_id
  WHERE d.parsed_date IS NOT NULL GROUP BY 1, 2 HAVING SUM(t.total) IS NOT NULL)
SELECT m.order_year, m.order_month, CAST(m.sales AS DOUBLE) AS total_sales, CAST(m.sales - b.sales AS DOUBLE) AS change,
       CAST(SUM(m.sales) OVER (PARTITION BY m.order_year ORDER BY m.order_month) AS DOUBLE) AS year_to_date
FROM months m LEFT JOIN months b ON b.order_year * 12 + b.order_month = m.order_year * 12 + m.order_month - 1
ORDER BY 1, 2
"""

CUSTOMER_SCORES_SQL = f"""
WITH {TYPED_ORDER_LINES_SQL.strip()}, {PARSED_ORDER_DATES_SQL.strip()},
customers AS (
  SELECT h.customer_code, max(d.parsed_date) AS last_order, CAST(count(*) AS BIGINT) AS order_count,
         CAST(coalesce(SUM(t.total), 0) AS DOUBLE) AS total_sales
  FROM order_headers h JOIN parsed_dates d ON d.order_id = h.order_id LEFT JOIN order_totals_exact t ON t.order_id = h.order_id
  WHERE h.customer_code IS NOT NULL GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order NULLS FIRST) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER () AS INT) AS monetary_score
FROM customers
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines),
baskets AS (SELECT product_id, CAST(count(*) AS BIGINT) AS n FROM held GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(count(*) AS BIGINT) AS baskets_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, baskets_together, a.n AS baskets_a, b.n AS baskets_b,
       baskets_together * CAST((SELECT count(DISTINCT order_id) FROM held) AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN baskets a ON a.product_id = product_a JOIN baskets b ON b.product_id = product_b
"""


def sales_trend_job(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Monthly sales with their trend, and sales per customer and year, both written in order.

    The joined order totals are written once and both reports read them.
    """
    run = runs.new_run_folder(output_dir)
    joined = sales.orders_with_totals(read_table(spark, input_dir, "order_headers"), read_table(spark, input_dir, "order_lines"))
    totals = read_parquet(spark, write_parquet(joined.select("customer_code", "order_date", "total"), f"{run}/order_totals"))
    customers = sort_ascending(sales.sales_by_customer_year(totals), ["customer_code", "order_year"])
    outputs = {
        "trend": write_parquet(sales.sales_trend(totals), f"{run}/trend"),
        "sales_by_customer_year": write_parquet(customers, f"{run}/sales_by_customer_year"),
    }
    runs.commit(spark, run)
    return JobResult(
        table=sort_ascending(read_parquet(spark, outputs["trend"]), ["order_year", "order_month"]),
        reports={"sales_by_customer_year": read_parquet(spark, outputs["sales_by_customer_year"])}, outputs=outputs,
    )


def sales_trend_report(spark: SparkSession, base: str) -> DataFrame:
    """Sales per month in calendar order, with the change from the month before and the year to date."""
    return sales_trend_job(spark, base, new_work_dir(spark, "sales_trend_report")).table


def customer_rfm_scores(spark: SparkSession, base: str) -> DataFrame:
    """Customers scored 1 to 5 by how recently, how often and for how much they ordered."""
    return sales.customer_scores(read_table(spark, base, "order_headers"), read_table(spark, base, "order_lines"))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products ordered together and their lift, for cross-selling."""
    return baskets.product_pairs(read_table(spark, base, "order_lines"))


SALES_TABLE = (
    "order_id bigint, customer_code string, order_date date, ship_country string, product_id bigint, "
    "unit_price double, qty double, discount double, order_year int"
)

SALES_TABLE_SQL = f"""
WITH {TYPED_ORDER_LINES_SQL.strip()}, {PARSED_ORDER_DATES_SQL.strip()}
SELECT h.order_id, h.customer_code, d.parsed_date AS order_date, h.ship_country, l.product_id, CAST(l.price AS DOUBLE) AS unit_price,
       CAST(l.quantity AS DOUBLE) AS qty, CAST(l.discount_rate AS DOUBLE) AS discount, CAST(year(d.parsed_date) AS INT) AS order_year
FROM typed_lines l JOIN order_headers h ON h.order_id = l.order_id JOIN parsed_dates d ON d.order_id = h.order_id
WHERE l.price IS NOT NULL AND l.quantity IS NOT NULL AND l.discount_rate IS NOT NULL
"""


def sales_load_job(spark: SparkSession, headers_csv: str, lines_csv: str, output_dir: str) -> JobResult:
    """Order headers and lines from CSV files to one typed sales table, partitioned by order year.

    The files hold one record per line (see :func:`~tabletrail.sources.files.write_csv_lines`),
    so files of any size are read in splits. Lines without an order or with an unreadable field
    are kept with the reason under ``status=rejected`` of the same write. Each run writes a new
    folder under ``output_dir`` and commits it last, so a rerun replaces the table.
    """
    read = {name: Observation(f"{name}_loaded") for name in ("order_headers", "order_lines")}
    source = lambda path, name: read_csv_lines(spark, path, SCHEMAS[name]).observe(read[name], F.count(F.lit(1)).alias("rows"))
    day = parse_order_date("order_date")
    headers = source(headers_csv, "order_headers").select(
        "order_id", "customer_code", day.alias("order_date"), "ship_country", F.year(day).alias("order_year"), F.lit(True).alias("known")
    )
    joined = sales.quarantine_flags(source(lines_csv, "order_lines")).join(headers, "order_id", "left")
    reason = F.coalesce("bad_field", F.when(F.col("known").isNull(), F.lit("order_id")))
    fields = ("unit_price", "qty", "discount")
    rows = joined.withColumn("reason", reason).select(
        "order_id", "customer_code", "order_date", "ship_country", "product_id",
        *[F.when(F.col("reason").isNull(), F.trim(c)).try_cast("double").alias(c) for c in fields],
        *[F.when(F.col("reason").isNotNull(), F.col(c)).alias(f"{c}_text") for c in fields], "reason",
        F.when(F.col("reason").isNull(), "loaded").otherwise("rejected").alias("status"), "order_year",
    )
    run = runs.new_run_folder(output_dir)
    written = write_partitioned(rows, f"{run}/sales", ["status", "order_year"])
    runs.commit(spark, run)
    texts = [f"{c}_text" for c in fields]
    both = read_parquet(spark, written, f"{SALES_TABLE}, {', '.join(f'{c} string' for c in [*texts, 'reason', 'status'])}")
    return JobResult(
        table=both.where("status = 'loaded'").drop(*texts, "reason", "status"),
        metrics={name: seen.get["rows"] for name, seen in read.items()},
        reports={"rejected": both.where("status = 'rejected'").select("order_id", "product_id", *texts, "reason")},
        outputs={"sales": written},
    )
