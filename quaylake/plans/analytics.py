"""Customer and item analytics over the silver order tables.

Per-customer sequences (gaps between orders, sessions) are computed in two levels so
that no task holds a whole customer: first per (customer, UTC day), which spreads a
reseller account holding a tenth of all orders over every day it orders on, then
over the per-day summaries of a customer, whose count is bounded by the calendar.

Each ``<name>_job(spark, root)`` reads the delivered tables under ``root`` (a folder of
``<table>.parquet`` datasets) and returns the result of the query ``<name>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.functions.columns import line_amount, order_value
from quaylake.plans.gold import daily_sales
from quaylake.plans.retail import SILVER_CTES_SQL, RetailFeeds


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def _timed_orders(latest_orders: DataFrame) -> DataFrame:
    return latest_orders.where(F.col("customer_id").isNotNull()
                               & F.col("order_timestamp").isNotNull())


# --- cohorts, intervals, RFM -----------------------------------------------------------

def monthly_cohort_retention(latest_orders: DataFrame) -> DataFrame:
    """Buyers by month of first order, and how many order in each later month."""
    months = (_timed_orders(latest_orders)
              .select("customer_id",
                      F.trunc(F.to_date("order_timestamp"), "month").alias("order_month"))
              .distinct())
    cohorts = months.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    members = months.join(cohorts, "customer_id")
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (members.groupBy("cohort_month",
                              (_month_index(F.col("order_month"))
                               - _month_index(F.col("cohort_month"))).cast("int")
                              .alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("customers")))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "customers", "cohort_size",
                    (F.col("customers") / F.col("cohort_size")).alias("retention")))


def repeat_purchase_intervals(latest_orders: DataFrame) -> DataFrame:
    """Per repeat buyer: order count, least and greatest gap (s), mean gap (days).

    Gaps inside a UTC day come from a window per (customer, day); gaps that cross
    midnight come from a window over the customer's per-day first/last times.  The
    mean gap needs no gaps at all: (last - first) / (orders - 1).
    """
    o = _timed_orders(latest_orders).select(
        "customer_id", F.col("order_timestamp").cast("long").alias("t"),
        F.to_date("order_timestamp").alias("d"))
    in_day = Window.partitionBy("customer_id", "d").orderBy("t")
    gaps = o.withColumn("gap", F.col("t") - F.lag("t").over(in_day))
    days = gaps.groupBy("customer_id", "d").agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("first_t"), F.max("t").alias("last_t"),
        F.min("gap").alias("min_gap"), F.max("gap").alias("max_gap"))
    across = Window.partitionBy("customer_id").orderBy("d")
    days = days.withColumn("cross_gap", F.col("first_t") - F.lag("last_t").over(across))
    return (days.groupBy("customer_id")
            .agg(F.sum("n").alias("orders"),
                 F.least(F.min("min_gap"), F.min("cross_gap")).alias("min_gap_seconds"),
                 F.greatest(F.max("max_gap"), F.max("cross_gap")).alias("max_gap_seconds"),
                 F.min("first_t").alias("_first"), F.max("last_t").alias("_last"))
            .where(F.col("orders") >= 2)
            .select("customer_id", F.col("orders").cast("bigint"),
                    F.col("min_gap_seconds").cast("bigint"),
                    F.col("max_gap_seconds").cast("bigint"),
                    ((F.col("_last") - F.col("_first")) / (F.col("orders") - 1) / 86400)
                    .alias("mean_gap_days")))


def customer_rfm(latest_orders: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Recency (days), frequency and monetary value per buyer as of a date."""
    cutoff = F.lit(as_of).cast("date")
    day = F.to_date("order_timestamp")
    return (_timed_orders(latest_orders).where(day < cutoff)
            .groupBy("customer_id")
            .agg(F.max(day).alias("_last"), F.count(F.lit(1)).alias("frequency"),
                 F.sum(order_value("items")).alias("monetary"))
            .select("customer_id", F.datediff(cutoff, "_last").alias("recency_days"),
                    "frequency", "monetary"))


def running_customer_spend(lines: DataFrame) -> DataFrame:
    """Per buyer and order day: the day's amount and the running total to that day."""
    per_day = (lines.where(F.col("customer_id").isNotNull()
                           & F.col("order_timestamp").isNotNull())
               .groupBy("customer_id", F.to_date("order_timestamp").alias("order_date"))
               .agg(F.coalesce(F.sum(line_amount("item_quantity", "item_price")), _zero())
                    .alias("day_amount")))
    w = (Window.partitionBy("customer_id").orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_day.withColumn("running_amount", F.sum("day_amount").over(w))


# --- sessions ----------------------------------------------------------------------------

SESSION_GAP_SECONDS = 30 * 60


def order_sessions(latest_orders: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Shopping sessions per buyer: a gap of ``gap_seconds`` or more starts a new one.

    Level 1 splits each (customer, day) into sessions; level 2 joins a day's first
    session to the previous day's last when the gap across midnight is short.
    """
    o = _timed_orders(latest_orders).select(
        "customer_id", F.col("order_timestamp").cast("long").alias("t"),
        F.to_date("order_timestamp").alias("d"))
    in_day = Window.partitionBy("customer_id", "d").orderBy("t")
    running = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = F.coalesce((F.col("t") - F.lag("t").over(in_day)) >= gap_seconds, F.lit(True))
    day_sessions = (o.withColumn("_new", starts.cast("int"))
                    .withColumn("_s", F.sum("_new").over(running))
                    .groupBy("customer_id", "d", "_s")
                    .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"),
                         F.count(F.lit(1)).alias("n")))
    across = Window.partitionBy("customer_id").orderBy("first_t")
    across_running = across.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = F.coalesce((F.col("first_t") - F.lag("last_t").over(across)) >= gap_seconds,
                        F.lit(True))
    sessions = (day_sessions.withColumn("_new", joined.cast("int"))
                .withColumn("_sid", F.sum("_new").over(across_running))
                .groupBy("customer_id", "_sid")
                .agg(F.min("first_t").alias("_start"), F.max("last_t").alias("_last"),
                     F.sum("n").alias("orders")))
    return sessions.select(
        "customer_id", F.timestamp_seconds("_start").alias("session_start"),
        F.timestamp_seconds(F.col("_last") + gap_seconds).alias("session_end"),
        F.col("orders").cast("bigint"))


# --- items -------------------------------------------------------------------------------

def item_catalog_latest(lines: DataFrame) -> DataFrame:
    """Item dimension: latest name, category and price, first and last sighting."""
    latest = F.struct("order_timestamp", "item_price", "item_name", "item_category")
    return (lines.where(F.col("item_id").isNotNull() & F.col("order_timestamp").isNotNull())
            .groupBy("item_id")
            .agg(F.max(latest).alias("_w"), F.min("order_timestamp").alias("first_seen"),
                 F.max("order_timestamp").alias("last_seen"),
                 F.count(F.lit(1)).alias("lines"))
            .select("item_id", F.col("_w.item_name").alias("item_name"),
                    F.col("_w.item_category").alias("item_category"),
                    F.col("_w.item_price").alias("item_price"),
                    "first_seen", "last_seen", "lines"))


def item_price_history(lines: DataFrame) -> DataFrame:
    """Each price an item sold at, with first and last sighting, lines and units."""
    return (lines.where(F.col("item_id").isNotNull() & F.col("item_price").isNotNull()
                        & F.col("order_timestamp").isNotNull())
            .groupBy("item_id", "item_price")
            .agg(F.min("order_timestamp").alias("first_seen"),
                 F.max("order_timestamp").alias("last_seen"),
                 F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("item_quantity"), _zero()).alias("units")))


def basket_pairs(latest_orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """How often two different items are bought in the same order.

    Pairs are formed per order from its distinct item ids (a self-join on order_id
    with item_a < item_b).  An order's items travel in one record, so the pairs of an
    order are bounded by the size of that record; they are counted with a partial
    aggregation per pair.  Confidence divides by the orders containing item_a.
    """
    items = (latest_orders.select("order_id", F.explode("items.item_id").alias("item_id"))
             .where(F.col("item_id").isNotNull()).distinct())
    a = items.select("order_id", F.col("item_id").alias("item_a"))
    b = items.select("order_id", F.col("item_id").alias("item_b"))
    pairs = (a.join(b, "order_id").where(F.col("item_a") < F.col("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders"))
             .where(F.col("orders") >= min_orders))
    support = items.groupBy(F.col("item_id").alias("item_a")).agg(
        F.count(F.lit(1)).alias("_a_orders"))
    return (pairs.join(support, "item_a")
            .select("item_a", "item_b", "orders",
                    (F.col("orders") / F.col("_a_orders")).alias("confidence")))


def brand_color_sales(latest_orders: DataFrame) -> DataFrame:
    """Units and revenue per item brand and colour from the nested details."""
    el = latest_orders.select(F.explode("items").alias("x"))
    return (el.groupBy(F.col("x.details.brand").alias("brand"),
                       F.col("x.details.color").alias("color"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("x.quantity"), _zero()).alias("units"),
                 F.coalesce(F.sum(F.col("x.quantity") * F.col("x.price")), _zero())
                 .alias("revenue")))


# --- forecast ------------------------------------------------------------------------------

def daily_revenue_forecast(daily: DataFrame, horizon: int = 7) -> DataFrame:
    """Least-squares line through daily revenue, projected ``horizon`` days ahead.

    x is days since the earliest day.  The fit needs only sums over the daily rows, so
    it is one aggregate: it is computed against absolute day numbers u (the slope does
    not depend on the origin) and the intercept is moved to the earliest day.  The
    projected days are generated with ``sequence``.
    """
    u = F.unix_date("order_date").cast("double")
    y = F.col("total_revenue").cast("double")
    sums = (daily.where(F.col("order_date").isNotNull() & F.col("total_revenue").isNotNull())
            .groupBy()
            .agg(F.count(F.lit(1)).alias("n"), F.sum(u).alias("su"), F.sum(y).alias("sy"),
                 F.sum(u * y).alias("suy"), F.sum(u * u).alias("suu"),
                 F.min("order_date").alias("_d0"), F.max("order_date").alias("_last")))
    n, su, sy = F.col("n"), F.col("su"), F.col("sy")
    slope = (n * F.col("suy") - su * sy) / (n * F.col("suu") - su * su)
    fit = (sums.where(n >= 2).withColumn("slope", slope)
           .withColumn("intercept", (sy - F.col("slope") * su) / n
                       + F.col("slope") * F.unix_date("_d0").cast("double")))
    days = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k"))
    forecast_date = F.date_add("_last", F.col("_k"))
    return days.select(
        forecast_date.alias("forecast_date"),
        (F.col("intercept") + F.col("slope") * F.datediff(forecast_date, "_d0"))
        .alias("predicted_revenue"),
        "slope", "intercept")


# --- estimates and samples -------------------------------------------------------------------

def approx_daily_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct buyers per day estimated with HyperLogLog++ (relative std. error ``rsd``)."""
    return (lines.where(F.col("order_timestamp").isNotNull())
            .groupBy(F.to_date("order_timestamp").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("exact_lines"),
                 F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("estimated_customers")))


def approx_price_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 item price per category (GK sketch, rank error
    at most n / ``accuracy``)."""
    q = F.percentile_approx("item_price", [0.5, 0.9, 0.99], accuracy)
    return (lines.where(F.col("item_price").isNotNull())
            .groupBy("item_category")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("item_category", "lines", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_top_items(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequently ordered items.

    Counts per item are a map-side combined aggregate, so they are exact at no extra
    cost (well within the allowed error); the top ``k`` is a distributed top-k.
    """
    counts = (lines.where(F.col("item_id").isNotNull()).groupBy("item_id")
              .agg(F.count(F.lit(1)).cast("double").alias("estimated_lines")))
    order = [F.col("estimated_lines").desc(), F.col("item_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "item_id", "estimated_lines")


def sampled_order_audit(latest_orders: DataFrame, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of orders.

    Each order is kept when a 64-bit hash of (order_id, seed), scaled to [0, 1), falls
    below ``rate``: the decision depends only on the order and the seed, never on how
    the input is partitioned, so reruns and retried tasks draw the same sample.
    """
    u = (F.xxhash64(F.col("order_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
         .cast("double") / float(1 << 53))
    return (latest_orders.where(u < rate)
            .select("order_id", "customer_id",
                    F.to_date("order_timestamp").alias("order_date"), "order_status"))


# --- jobs ------------------------------------------------------------------------------------

def monthly_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_cohort_retention(RetailFeeds(spark, root).latest_orders(with_items=False))


def repeat_purchase_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_purchase_intervals(RetailFeeds(spark, root).latest_orders(with_items=False))


def customer_rfm_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_rfm(RetailFeeds(spark, root).latest_orders())


def running_customer_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return running_customer_spend(RetailFeeds(spark, root).order_lines())


def order_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return order_sessions(RetailFeeds(spark, root).latest_orders(with_items=False))


def item_catalog_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return item_catalog_latest(RetailFeeds(spark, root).order_lines())


def item_price_history_job(spark: SparkSession, root: str) -> DataFrame:
    return item_price_history(RetailFeeds(spark, root).order_lines())


def basket_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_pairs(RetailFeeds(spark, root).latest_orders())


def brand_color_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return brand_color_sales(RetailFeeds(spark, root).latest_orders())


def daily_revenue_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_revenue_forecast(daily_sales(RetailFeeds(spark, root).order_lines()))


def approx_daily_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_customers(RetailFeeds(spark, root).order_lines())


def approx_price_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_price_quantiles(RetailFeeds(spark, root).order_lines())


def approx_top_items_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_items(RetailFeeds(spark, root).order_lines())


def sampled_order_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return sampled_order_audit(RetailFeeds(spark, root).latest_orders())


# --- reference SQL (DuckDB) for the tests -------------------------------------------------------

_TIMED_ORDERS_SQL = """
, timed AS (SELECT * FROM latest_orders
            WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL)
"""

MONTHLY_COHORT_RETENTION_SQL = SILVER_CTES_SQL + _TIMED_ORDERS_SQL + """
, months AS (SELECT DISTINCT customer_id, date_trunc('month', order_timestamp)::DATE AS m
             FROM timed)
, cohorts AS (SELECT customer_id, min(m) AS cohort_month FROM months GROUP BY 1)
, sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(m.m) * 12 + month(m.m)) - (year(c.cohort_month) * 12 + month(c.cohort_month))
            AS INTEGER) AS month_offset,
       count(*) AS customers, s.cohort_size, count(*) / s.cohort_size AS retention
FROM months m JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, month_offset, s.cohort_size
"""

REPEAT_PURCHASE_INTERVALS_SQL = SILVER_CTES_SQL + _TIMED_ORDERS_SQL + """
, g AS (SELECT customer_id, epoch(order_timestamp) AS t,
               epoch(order_timestamp) - lag(epoch(order_timestamp)) OVER
                 (PARTITION BY customer_id ORDER BY order_timestamp, order_id) AS gap
        FROM timed)
SELECT customer_id, count(*) AS orders, CAST(min(gap) AS BIGINT) AS min_gap_seconds,
       CAST(max(gap) AS BIGINT) AS max_gap_seconds,
       (max(t) - min(t)) / (count(*) - 1) / 86400 AS mean_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
"""

CUSTOMER_RFM_SQL = SILVER_CTES_SQL + _TIMED_ORDERS_SQL + """
SELECT customer_id,
       CAST(date_diff('day', max(CAST(order_timestamp AS DATE)), DATE '2025-01-01') AS INTEGER)
         AS recency_days,
       count(*) AS frequency,
       CAST(sum((SELECT coalesce(sum(x.quantity * x.price), 0) FROM unnest(items) AS t(x)))
            AS BIGINT) AS monetary
FROM timed WHERE CAST(order_timestamp AS DATE) < DATE '2025-01-01'
GROUP BY customer_id
"""

RUNNING_CUSTOMER_SPEND_SQL = SILVER_CTES_SQL + """
, d AS (SELECT customer_id, CAST(order_timestamp AS DATE) AS order_date,
               CAST(coalesce(sum(item_quantity * item_price), 0) AS BIGINT) AS day_amount
        FROM lines WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, order_date, day_amount,
       CAST(sum(day_amount) OVER (PARTITION BY customer_id ORDER BY order_date) AS BIGINT)
         AS running_amount
FROM d
"""

ORDER_SESSIONS_SQL = SILVER_CTES_SQL + _TIMED_ORDERS_SQL + """
, f AS (SELECT customer_id, order_timestamp,
               CASE WHEN order_timestamp - lag(order_timestamp) OVER w < INTERVAL 30 MINUTE
                    THEN 0 ELSE 1 END AS new_session
        FROM timed WINDOW w AS (PARTITION BY customer_id ORDER BY order_timestamp))
, s AS (SELECT *, sum(new_session) OVER (PARTITION BY customer_id ORDER BY order_timestamp
                                          ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT customer_id, min(order_timestamp) AS session_start,
       max(order_timestamp) + INTERVAL 30 MINUTE AS session_end, count(*) AS orders
FROM s GROUP BY customer_id, sid
"""

ITEM_CATALOG_LATEST_SQL = SILVER_CTES_SQL + """
SELECT item_id, item_name, item_category, item_price, first_seen, last_seen, n AS lines FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY order_timestamp DESC,
              item_price DESC NULLS LAST, item_name DESC NULLS LAST,
              item_category DESC NULLS LAST) AS rn,
         min(order_timestamp) OVER (PARTITION BY item_id) AS first_seen,
         max(order_timestamp) OVER (PARTITION BY item_id) AS last_seen,
         count(*) OVER (PARTITION BY item_id) AS n
  FROM lines WHERE item_id IS NOT NULL AND order_timestamp IS NOT NULL) WHERE rn = 1
"""

ITEM_PRICE_HISTORY_SQL = SILVER_CTES_SQL + """
SELECT item_id, item_price, min(order_timestamp) AS first_seen, max(order_timestamp) AS last_seen,
       count(*) AS lines, CAST(coalesce(sum(item_quantity), 0) AS BIGINT) AS units
FROM lines WHERE item_id IS NOT NULL AND item_price IS NOT NULL AND order_timestamp IS NOT NULL
GROUP BY 1, 2
"""

BASKET_PAIRS_SQL = SILVER_CTES_SQL + """
, items AS (SELECT DISTINCT order_id, it.item_id AS item_id
            FROM (SELECT order_id, unnest(items) AS it FROM latest_orders)
            WHERE it.item_id IS NOT NULL)
, support AS (SELECT item_id, count(*) AS n FROM items GROUP BY 1)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders,
       count(*) / any_value(s.n) AS confidence
FROM items a JOIN items b ON a.order_id = b.order_id AND a.item_id < b.item_id
JOIN support s ON s.item_id = a.item_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

BRAND_COLOR_SALES_SQL = SILVER_CTES_SQL + """
SELECT x.details.brand AS brand, x.details.color AS color, count(*) AS lines,
       CAST(coalesce(sum(x.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(x.quantity * x.price), 0) AS BIGINT) AS revenue
FROM (SELECT unnest(items) AS x FROM latest_orders) GROUP BY 1, 2
"""

DAILY_REVENUE_FORECAST_SQL = SILVER_CTES_SQL + """
, daily AS (SELECT CAST(order_timestamp AS DATE) AS d, sum(item_price * item_quantity) AS y
            FROM lines GROUP BY 1)
, pts AS (SELECT d, date_diff('day', min(d) OVER (), d) AS x, y FROM daily
          WHERE d IS NOT NULL AND y IS NOT NULL)
, fit AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
                 min(d) AS d0, max(d) AS last FROM pts HAVING count(*) >= 2)
SELECT CAST(last + CAST(k AS INTEGER) AS DATE) AS forecast_date,
       intercept + slope * date_diff('day', d0, CAST(last + CAST(k AS INTEGER) AS DATE))
         AS predicted_revenue,
       slope, intercept
FROM fit, range(1, 8) AS r(k)
"""
