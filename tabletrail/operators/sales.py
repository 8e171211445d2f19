"""Order reporting: validated order lines, net prices, order totals and sales reports.

Money is exact: price, quantity and discount are read as text and multiplied digit by
digit, and sums turn into doubles only when they are finished (see
:mod:`tabletrail.functions.money`). They do not depend on how rows are partitioned. Reports
aggregate lines to one row per order before joining to headers, so the join carries one row
per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletrail.functions.dates import parse_order_date
from tabletrail.functions.money import as_double, difference, line_amount, line_value, sum_amounts
from tabletrail.functions.text import digits_or_null, normalized_label, plain_decimal_or_null
from tabletrail.operators.hierarchy import branch_totals
from tabletrail.operators.relational import sort_ascending
from tabletrail.operators.stats import rows_below
from tabletrail.session import work_root


def typed_lines(lines: DataFrame) -> DataFrame:
    """Order lines with ``price``, ``quantity`` and ``discount_rate`` as trimmed number text.

    ``unit_price`` and ``discount`` must be plain decimals and ``qty`` digits only; any
    other text (``$18.40``, ``18,40``, ``1.5``, ``5%``, blanks) is null.
    """
    return lines.select(
        "order_id",
        "product_id",
        plain_decimal_or_null("unit_price").alias("price"),
        digits_or_null("qty").alias("quantity"),
        plain_decimal_or_null("discount").alias("discount_rate"),
    )


def net_amount() -> Column:
    """``price * quantity * (1 - discount)`` of a typed line; null parts if any factor is null."""
    return line_amount(F.col("price"), F.col("quantity"), F.col("discount_rate"))


def discount_amount() -> Column:
    """``price * quantity * discount`` of a typed line: the money given away."""
    return line_amount(F.col("price"), F.col("quantity"), F.col("discount_rate"), rest=False)


def line_net_price(lines: DataFrame) -> DataFrame:
    """One row per order line (repeats kept): ``order_id, product_id, order_price``."""
    price = line_value(F.col("price"), F.col("quantity"), F.col("discount_rate"))
    return typed_lines(lines).select("order_id", "product_id", price.alias("order_price"))


def order_totals_exact(lines: DataFrame) -> DataFrame:
    """``order_id, total`` with ``total`` the sum of non-null net prices as an amount.

    One row per distinct ``order_id`` of the lines; null parts when no line has a net price.
    Partial aggregation runs before the shuffle, so repeated lines cost nothing extra.
    """
    return typed_lines(lines).groupBy("order_id").agg(sum_amounts(net_amount()).alias("total"))


def order_totals(lines: DataFrame) -> DataFrame:
    """Total net price per order id found in the lines, as a double."""
    return order_totals_exact(lines).select("order_id", as_double("total").alias("total"))


def orders_with_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers of orders that have at least one line, with their exact ``total``.

    The inner join drops orders without lines and lines without a header. The
    totals side is already hash-partitioned on ``order_id`` by its aggregation.
    """
    return headers.join(order_totals_exact(lines), "order_id", "inner")


def with_order_period(orders: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add ``order_year`` and ``order_month`` from the parsed order date text."""
    d = parse_order_date(date_col)
    return orders.withColumns({"order_year": F.year(d), "order_month": F.month(d)})


def _mean(c: str) -> Column:
    return as_double(sum_amounts(c)) / F.count(as_double(c))


def sales_by_month(orders_totals: DataFrame) -> DataFrame:
    """Sum of order totals per ``order_year, order_month`` (null date: one null row)."""
    return (
        with_order_period(orders_totals)
        .groupBy("order_year", "order_month")
        .agg(as_double(sum_amounts("total")).alias("total_sales"))
    )


def sales_trend(orders_totals: DataFrame) -> DataFrame:
    """Sales per calendar month with the change from the month before and the year to date.

    Only months with sales have a row; after a gap there is no month before to compare with,
    so ``change`` is null. The windows run over one row per month.
    """
    months = with_order_period(orders_totals).where("order_year is not null").groupBy("order_year", "order_month").agg(
        sum_amounts("total").alias("sales")
    ).where(as_double("sales").isNotNull()).withColumn("number", F.col("order_year") * 12 + F.col("order_month"))
    before = Window.orderBy("number").rangeBetween(-1, -1)
    last, this_year = F.first("sales").over(before), Window.partitionBy("order_year").orderBy("order_month")
    sums = F.struct(*[F.sum(f"sales.{part}").over(this_year).alias(part) for part in ("exact", "beyond")])
    return sort_ascending(
        months.select(
            "order_year", "order_month", as_double("sales").alias("total_sales"),
            F.when(last.isNotNull(), as_double(difference("sales", last))).alias("change"), as_double(sums).alias("year_to_date"),
        ),
        ["order_year", "order_month"],
    )


def customer_scores(headers: DataFrame, lines: DataFrame, grades: int = 5) -> DataFrame:
    """Customers graded by how recently, how often and for how much they ordered.

    A grade is 1 plus the share of customers with a strictly lower value, in ``grades``
    steps, so equal values get equal grades. A customer without a readable order date counts
    as the least recent, one without readable lines as having spent nothing.
    """
    work_root(headers.sparkSession)
    orders = headers.where("customer_code is not null").select("order_id", "customer_code", parse_order_date("order_date").alias("day"))
    per_customer = orders.join(order_totals_exact(lines), "order_id", "left").groupBy("customer_code").agg(
        F.max("day").alias("last_order"), F.count(F.lit(1)).alias("order_count"), sum_amounts("total").alias("total")
    )
    spent = F.coalesce(as_double("total"), F.lit(0.0)).alias("total_sales")
    graded = per_customer.select("customer_code", "last_order", "order_count", spent).checkpoint()
    n = graded.count()
    for name, value in (("recency", "last_order"), ("frequency", "order_count"), ("monetary", "total_sales")):
        lower = rows_below(graded, value).select(F.col(value).alias("_value"), "below")
        graded = graded.join(lower, F.col(value).eqNullSafe(F.col("_value"))).withColumn(
            f"{name}_score", (F.lit(1) + F.floor(F.col("below") * grades / F.lit(max(n, 1)))).cast("int")
        ).drop("_value", "below")
    return graded


def retention_cohorts(headers: DataFrame) -> DataFrame:
    """Customers by the month of their first order, with the share that orders again in later months.

    ``months_later`` counts calendar months from the cohort's month. Orders without a customer
    or a readable date are left out. A customer's distinct months are collected in one
    aggregation, so even one with most of the orders is a single short list.
    """
    month = F.trunc(parse_order_date("order_date"), "month")
    orders = headers.select("customer_code", month.alias("month")).where("customer_code is not null and month is not null")
    customers = orders.groupBy("customer_code").agg(F.collect_set("month").alias("months"))
    active = customers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    number = lambda c: F.year(c) * 12 + F.month(c)
    cohorts = active.groupBy("cohort_month", (number("month") - number("cohort_month")).alias("months_later")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # Everyone in a cohort ordered in its own month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_later", "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention")
    )


def team_sales(staff: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Members, orders and net sales of every employee's team: the employee and all who report
    to them, directly or through others (see :func:`~tabletrail.operators.hierarchy.branch_totals`).

    Orders are summed per employee before the staff lookup.
    """
    handled = headers.select("order_id", "employee_id").where("employee_id is not null").join(order_totals_exact(lines), "order_id", "left")
    own = handled.groupBy("employee_id").agg(F.count(F.lit(1)).alias("team_orders"), sum_amounts("total").alias("team_sales"))
    members = staff.select("employee_id", "reports_to", F.lit(1).cast("bigint").alias("team_size")).join(own, "employee_id", "left")
    members = members.withColumn("team_orders", F.coalesce("team_orders", F.lit(0)))
    teams = branch_totals(members, "employee_id", "reports_to", {"team_size": F.sum, "team_orders": F.sum, "team_sales": sum_amounts})
    return teams.withColumn("team_sales", F.coalesce(as_double("team_sales"), F.lit(0.0)))


def product_months(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Quantity ordered per ``product_id`` and ``month`` (months since year 0), over lines with a
    readable quantity whose order has a readable date."""
    day = parse_order_date("order_date")
    dated = headers.select("order_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).where("month is not null")
    counted = typed_lines(lines).select("order_id", "product_id", F.col("quantity").cast("double").alias("qty")).where("qty is not null")
    return counted.join(dated, "order_id").groupBy("product_id", "month").agg(F.sum("qty").alias("qty"))


def sales_by_customer_year(orders_totals: DataFrame) -> DataFrame:
    """Sum of order totals per ``customer_code, order_year``."""
    return (
        with_order_period(orders_totals)
        .groupBy("customer_code", "order_year")
        .agg(as_double(sum_amounts("total")).alias("total_sales"))
    )


def mean_order_by_customer_year(orders_totals: DataFrame) -> DataFrame:
    """Mean order total per ``customer_code, order_year``, over orders, not lines."""
    return (
        with_order_period(orders_totals)
        .groupBy("customer_code", "order_year")
        .agg(_mean("total").alias("avg_total"))
    )


def mean_order_by_customer(orders_totals: DataFrame, name: str = "avg_total") -> DataFrame:
    """Mean order total per ``customer_code``, highest first, nulls last."""
    return (
        orders_totals.groupBy("customer_code")
        .agg(_mean("total").alias(name))
        .orderBy(F.col(name).desc_nulls_last(), F.col("customer_code").asc_nulls_last())
    )


def _per_country(headers: DataFrame, lines: DataFrame, amount: Column, name: str) -> DataFrame:
    per_order = typed_lines(lines).groupBy("order_id").agg(sum_amounts(amount).alias("amount"))
    joined = headers.select("order_id", normalized_label("ship_country").alias("ship_country")).join(
        per_order, "order_id", "inner"
    )
    return (
        joined.groupBy("ship_country")
        .agg(as_double(sum_amounts("amount")).alias(name))
        .orderBy(F.col(name).desc_nulls_last(), F.col("ship_country").asc_nulls_last())
    )


def sales_by_country(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Discount given away per normalized ship country, largest first.

    ``product_sales`` multiplies by the discount, so it is the money given away, not
    revenue (see :func:`revenue_by_country`). Lines are summed per order before the
    join; lines with a null factor are skipped and a country with none left gets null.
    """
    return _per_country(headers, lines, discount_amount(), "product_sales")


def revenue_by_country(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Net revenue, ``price * quantity * (1 - discount)``, per normalized ship
    country, largest first; the same rules as :func:`sales_by_country`."""
    return _per_country(headers, lines, net_amount(), "net_revenue")


def top_by_count(df: DataFrame, key: Column, name: str, k: int, count_name: str = "order_count") -> DataFrame:
    """The ``k`` groups of ``key`` with the most rows, ranked 1..k.

    Ties go to the smaller key, null last. ``orderBy`` followed by ``limit`` plans as
    a per-partition top-k, so only k rows per partition reach the final sort.
    """
    order = [F.col(count_name).desc(), F.col(name).asc_nulls_last()]
    top = df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias(count_name)).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), name, count_name
    )


def quarantine_flags(lines: DataFrame) -> DataFrame:
    """Order lines with ``bad_field``: the first of unit_price, qty, discount that
    cannot be read, or null when all three can.

    The form of the text decides alone, whatever its length (see :func:`typed_lines`),
    so the lines without a bad field are exactly those with a net price.
    """
    typed = {
        "unit_price": plain_decimal_or_null("unit_price"),
        "qty": digits_or_null("qty"),
        "discount": plain_decimal_or_null("discount"),
    }
    bad = (
        F.when(typed["unit_price"].isNull(), F.lit("unit_price"))
        .when(typed["qty"].isNull(), F.lit("qty"))
        .when(typed["discount"].isNull(), F.lit("discount"))
    )
    return lines.select("order_id", "product_id", "unit_price", "qty", "discount", bad.alias("bad_field"))


def order_lines_with_country(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order line with its order's ship country, fields as stored (inner join)."""
    return lines.join(headers.select("order_id", "ship_country"), "order_id", "inner").select(
        "order_id", "ship_country", "unit_price", "qty", "discount"
    )


def orphan_order_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Order ids of the lines with no header, with their line counts.

    Counting first shrinks the lines to one row per id before the anti join.
    """
    counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    return counts.join(headers.select("order_id"), "order_id", "left_anti")


def orders_missing_total(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders that have lines but no line with a readable net price."""
    return (
        orders_with_totals(headers, lines)
        .where(as_double("total").isNull())
        .select("order_id", "customer_code")
    )


def order_total_quantiles(lines: DataFrame, quantiles: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of non-null order totals (relative rank error 1/accuracy)."""
    totals = order_totals(lines).where(F.col("total").isNotNull())
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return totals.agg(F.percentile_approx("total", qs, accuracy).alias("v")).select(
        F.posexplode("v").alias("i", "value")
    ).select(qs[F.col("i")].alias("q"), "value")
