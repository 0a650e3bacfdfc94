"""Gold summaries over the silver tables.

Plans aggregate the (large) order lines first and join afterwards: the line table is
reduced to one row per customer, day or state with map-side partial aggregation, so a
reseller account holding a tenth of all lines sends one partial row per map task, not
its lines, through the shuffle.  Distinct counts are planned by Spark as a two-level
aggregation keyed by (group, value), which spreads a hot group over many reducers.

Each ``<name>_job(spark, root)`` reads the delivered tables under ``root`` (a folder of
``<table>.parquet`` datasets) and returns the result of the query ``<name>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.functions.columns import label_key, line_amount, order_value
from quaylake.operators.orders import flatten_order_lines
from quaylake.plans.retail import SILVER_CTES_SQL, RetailFeeds
from quaylake.session import new_run_dir
from quaylake.sources.tables import publish_checked

SUMMARY_COLUMNS = ["customer_id", "customer_name", "date_of_birth", "telephone", "email",
                   "address_line_1", "city", "state", "postcode"]


def customer_order_summary(customers: DataFrame, addresses: DataFrame,
                           lines: DataFrame) -> DataFrame:
    """Per customer: contact details, current address and order measures.

    Inner joins on customer_id: customers without a current address or without order
    lines drop out, as do lines of unknown customers.  Lines are aggregated per
    customer before the joins, which is equivalent because customers and current
    addresses have one row per customer.
    """
    amount = line_amount("item_quantity", "item_price")
    day = F.to_date("order_timestamp")
    per_customer = (lines.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count_distinct("order_id").alias("total_orders"),
                         F.sum("item_quantity").alias("total_items_ordered"),
                         F.sum(amount).alias("total_order_amount"),
                         F.min(day).alias("first_order_date"),
                         F.max(day).alias("last_order_date")))
    return join_summary(customers, addresses, per_customer)


def join_summary(customers: DataFrame, addresses: DataFrame, per_customer: DataFrame) -> DataFrame:
    """Join the order measures of each customer with contact details and current address."""
    joined = (customers.join(addresses.select(*SUMMARY_COLUMNS[:1], *SUMMARY_COLUMNS[5:]),
                             "customer_id", "inner")
              .join(per_customer, "customer_id", "inner"))
    return joined.select(
        *SUMMARY_COLUMNS, "total_orders", "total_items_ordered", "total_order_amount",
        F.try_divide(F.col("total_order_amount"), F.col("total_orders")).cast("double")
        .alias("avg_order_value"),
        "first_order_date", "last_order_date",
        F.datediff("last_order_date", "first_order_date").alias("customer_lifetime_days"))


def daily_sales(lines: DataFrame, distinct_orders: bool = False) -> DataFrame:
    """Per UTC order day: orders, revenue, distinct customers and revenue per order.

    By default ``total_orders`` counts order *lines* (non-null order_id), as the
    published daily summary does; ``distinct_orders=True`` counts distinct orders.
    """
    orders = (F.count_distinct("order_id") if distinct_orders else F.count("order_id"))
    return (lines.groupBy(F.to_date("order_timestamp").alias("order_date"))
            .agg(orders.alias("total_orders"),
                 F.sum(line_amount("item_price", "item_quantity")).alias("total_revenue"),
                 F.count_distinct("customer_id").alias("total_customers"))
            .withColumn("average_order_value",
                        F.try_divide(F.col("total_revenue"), F.col("total_orders"))
                        .cast("double")))


def state_sales(lines: DataFrame, addresses: DataFrame) -> DataFrame:
    """Revenue, orders and customers per state of each buyer's current address.

    Lines are first reduced to one row per (customer, order) with map-side partial
    sums, then joined to the current addresses (one row per customer) and aggregated by
    state; distinct orders stay exact because the order id is kept.  Spark plans the
    join as a shuffle on customer_id, or a broadcast when AQE measures the address side
    as small; AQE's skew-join handling splits a hot customer's partition.
    """
    per_order = (lines.groupBy("customer_id", "order_id")
                 .agg(F.sum("item_quantity").alias("_units"),
                      F.sum(line_amount("item_quantity", "item_price")).alias("_revenue")))
    joined = per_order.join(addresses.select("customer_id", "state"), "customer_id", "inner")
    return (joined.groupBy("state")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum("_units").alias("units"), F.sum("_revenue").alias("revenue")))


def category_daily_revenue(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per order day and item category."""
    return (lines.groupBy(F.to_date("order_timestamp").alias("order_date"), "item_category")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("item_quantity").alias("units"),
                 F.sum(line_amount("item_quantity", "item_price")).alias("revenue")))


def payment_method_daily_mix(lines: DataFrame) -> DataFrame:
    """Distinct orders, revenue and revenue share per order day and payment method.

    The method label ignores case and surrounding white space.  The day total for the
    share is a window over the (small) aggregated rows of each day.
    """
    mix = (lines.groupBy(F.to_date("order_timestamp").alias("order_date"),
                         label_key("payment_method").alias("method"))
           .agg(F.count_distinct("order_id").alias("orders"),
                F.sum(line_amount("item_quantity", "item_price")).alias("revenue")))
    day_total = F.sum("revenue").over(Window.partitionBy("order_date"))
    return mix.withColumn("share", F.when(day_total != 0,
                                          F.try_divide(F.col("revenue"), day_total)))


def order_status_counts(latest_orders: DataFrame) -> DataFrame:
    """Orders and revenue per latest delivered status (case and surrounding space ignored)."""
    value = F.aggregate(F.coalesce("items", F.array()), F.lit(None).cast("bigint"),
                        lambda acc, x: F.when(
                            (x["quantity"] * x["price"]).isNull(), acc)
                        .otherwise(F.coalesce(acc, F.lit(0).cast("bigint"))
                                   + x["quantity"] * x["price"]))
    return (latest_orders.groupBy(label_key("order_status").alias("status"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(value).alias("revenue")))


def top_customers_by_amount(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the greatest order amount, ranked (ties: smaller id).

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps its best
    ``k``), so only ``k`` rows per task reach the final merge.
    """
    per_customer = (lines.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.coalesce(F.sum(line_amount("item_quantity", "item_price")),
                                    F.lit(0).cast("bigint")).alias("amount"),
                         F.count_distinct("order_id").alias("orders")))
    top = per_customer.orderBy(F.col("amount").desc(), F.col("customer_id").asc()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("amount").desc(),
                                                         F.col("customer_id").asc()))
                      .alias("rank"), "customer_id", "amount", "orders")


def top_items_by_revenue(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per item category, the ``k`` items with the greatest revenue, ranked."""
    per_item = (lines.where(F.col("item_id").isNotNull())
                .groupBy("item_category", "item_id")
                .agg(F.coalesce(F.sum(line_amount("item_quantity", "item_price")),
                                F.lit(0).cast("bigint")).alias("revenue"),
                     F.coalesce(F.sum("item_quantity"), F.lit(0).cast("bigint"))
                     .alias("units")))
    w = Window.partitionBy("item_category").orderBy(F.col("revenue").desc(),
                                                    F.col("item_id").asc())
    return (per_item.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("item_category", "rank", "item_id", "revenue", "units"))


# Order-value bands: label and inclusive lower bound, in ascending order.
ORDER_VALUE_BANDS = [("0-49", 0), ("50-99", 50), ("100-249", 100), ("250-499", 250),
                     ("500-999", 500), ("1000+", 1000)]


def order_value_bands(latest_orders: DataFrame) -> DataFrame:
    """Order count and revenue per fixed order-value band (non-empty orders only)."""
    value = order_value("items")
    band = F.lit(None).cast("string")
    for label, low in ORDER_VALUE_BANDS:
        band = F.when(value >= low, F.lit(label)).otherwise(band)
    return (latest_orders.where(F.size(F.coalesce("items", F.array())) > 0)
            .select(band.alias("band"), value.alias("value"))
            .groupBy("band").agg(F.count(F.lit(1)).alias("orders"),
                                 F.sum("value").alias("revenue")))


# Age bands: label and inclusive lower age, ascending; a null birth date is "unknown".
AGE_BANDS = [("under_25", 0), ("25_34", 25), ("35_44", 35), ("45_54", 45), ("55_64", 55),
             ("65_plus", 65)]


def age_band_sales(summary: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Buyers and order amounts per age band of the customer summary."""
    as_of_date = F.lit(as_of).cast("date")
    dob = F.col("date_of_birth")
    # whole years completed: the year difference, less one before the birthday
    age = (F.year(as_of_date) - F.year(dob)
           - F.when(F.date_format(dob, "MM-dd") > F.date_format(as_of_date, "MM-dd"), 1)
           .otherwise(0))
    # A birth date after ``as_of`` gives a negative age, which is under 25 as well.
    band = F.when(dob.isNotNull(), F.lit("under_25")).otherwise(F.lit("unknown"))
    for label, low in AGE_BANDS:
        band = F.when(F.col("date_of_birth").isNotNull() & (age >= low), F.lit(label)) \
            .otherwise(band)
    return (summary.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("total_orders").alias("orders"),
                 F.sum("total_order_amount").alias("amount"))
            .withColumn("avg_amount_per_customer",
                        F.try_divide(F.col("amount"), F.col("customers")).cast("double")))


def sales_reconciliation(lines: DataFrame, latest_lines: DataFrame, delivered: DataFrame,
                         accepted: DataFrame, addressed: DataFrame) -> DataFrame:
    """Per order day, why revenue of the daily sales is or isn't in the customer summary.

    ``latest_lines`` are the lines of each order's latest copy only; the last three tables hold the
    customer_id of customers that were delivered, passed the rules and have a current address.
    Both line tables are reduced to a row per day and customer before the join. A line without
    customer_id counts as ``never_delivered``.
    """
    revenue = F.sum(line_amount("item_price", "item_quantity"))
    by = [F.to_date("order_timestamp").alias("order_date"), "customer_id"]
    every = lines.groupBy(*by).agg(F.count(F.lit(1)).alias("lines"), revenue.alias("revenue"))
    once = latest_lines.groupBy(*by).agg(revenue.alias("revenue_once"))
    steps = [delivered, accepted, addressed]
    reached = steps[0].select("customer_id", F.lit(1).alias("step"))
    for number, customers in enumerate(steps[1:], start=1):
        reached = reached.unionByName(customers.select("customer_id", F.lit(1 << number).alias("step")))
    reached = (reached.where("customer_id is not null").groupBy("customer_id")
               .agg(F.bit_or("step").alias("steps")))

    def has(number: int):
        return F.coalesce(F.col("steps").bitwiseAND(1 << number) != 0, F.lit(False))
    outcome = (F.when(~has(0), "never_delivered").when(~has(1), "not_accepted")
               .when(~has(2), "no_address").otherwise("in_summary"))
    return (every.unionByName(once, allowMissingColumns=True).join(reached, "customer_id", "left")
            .groupBy("order_date", outcome.alias("outcome"))
            .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"),
                 F.sum("revenue_once").alias("revenue_once"))
            .where("lines > 0"))


# --- jobs over a folder of delivered tables ---

def build_customer_order_summary(feeds: RetailFeeds) -> DataFrame:
    """The customer summary over the silver frames of ``feeds``."""
    return customer_order_summary(feeds.silver_customers(), feeds.current_addresses(),
                                  feeds.order_lines())


def customer_order_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the customer summary table and return it.

    The fail rules of the three feeds are counted inside the summary's own pass; the
    table is published only when none was broken.
    """
    feeds = RetailFeeds(spark, root, checks="during")
    out = new_run_dir(spark, "customer_order_summary")
    return publish_checked(build_customer_order_summary(feeds), f"{out}/table",
                           feeds.raise_on_failures)


def gold_sales_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the daily sales summary table (line counts) and return it."""
    feeds = RetailFeeds(spark, root, checks="during")
    out = new_run_dir(spark, "gold_sales_summary")
    return publish_checked(daily_sales(feeds.order_lines()), f"{out}/table",
                           feeds.raise_on_failures)


def gold_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per day and outcome: what the customer summary leaves out, and repeated deliveries."""
    feeds = RetailFeeds(spark, root)
    return sales_reconciliation(
        feeds.order_lines(), flatten_order_lines(feeds.latest_orders()), feeds.customer_feed,
        feeds.silver_customers(), feeds.current_addresses())


def daily_sales_distinct_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_sales(RetailFeeds(spark, root).order_lines(), distinct_orders=True)


def state_sales_summary_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = RetailFeeds(spark, root)
    return state_sales(feeds.order_lines(), feeds.current_addresses())


def category_daily_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return category_daily_revenue(RetailFeeds(spark, root).order_lines())


def payment_method_daily_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_method_daily_mix(RetailFeeds(spark, root).order_lines())


def order_status_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return order_status_counts(RetailFeeds(spark, root).latest_orders())


def top_customers_by_amount_job(spark: SparkSession, root: str) -> DataFrame:
    return top_customers_by_amount(RetailFeeds(spark, root).order_lines())


def top_items_by_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return top_items_by_revenue(RetailFeeds(spark, root).order_lines())


def order_value_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return order_value_bands(RetailFeeds(spark, root).latest_orders())


def age_band_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return age_band_sales(build_customer_order_summary(RetailFeeds(spark, root)))


# --- reference SQL (DuckDB) for the tests ---

GOLD_SALES_SUMMARY_SQL = SILVER_CTES_SQL + """
SELECT CAST(order_timestamp AS DATE) AS order_date, count(order_id) AS total_orders,
       CAST(sum(item_price * item_quantity) AS BIGINT) AS total_revenue,
       count(DISTINCT customer_id) AS total_customers,
       sum(item_price * item_quantity) / nullif(count(order_id), 0) AS average_order_value
FROM lines GROUP BY 1
"""

DAILY_SALES_DISTINCT_ORDERS_SQL = SILVER_CTES_SQL + """
SELECT CAST(order_timestamp AS DATE) AS order_date, count(DISTINCT order_id) AS total_orders,
       CAST(sum(item_price * item_quantity) AS BIGINT) AS total_revenue,
       count(DISTINCT customer_id) AS total_customers,
       sum(item_price * item_quantity) / nullif(count(DISTINCT order_id), 0)
         AS average_order_value
FROM lines GROUP BY 1
"""

STATE_SALES_SUMMARY_SQL = SILVER_CTES_SQL + """
SELECT a.state, count(DISTINCT l.order_id) AS orders, count(DISTINCT l.customer_id) AS customers,
       CAST(sum(l.item_quantity) AS BIGINT) AS units,
       CAST(sum(l.item_quantity * l.item_price) AS BIGINT) AS revenue
FROM lines l JOIN current_addresses a ON l.customer_id = a.customer_id
GROUP BY a.state
"""

CATEGORY_DAILY_REVENUE_SQL = SILVER_CTES_SQL + """
SELECT CAST(order_timestamp AS DATE) AS order_date, item_category, count(*) AS lines,
       CAST(sum(item_quantity) AS BIGINT) AS units,
       CAST(sum(item_quantity * item_price) AS BIGINT) AS revenue
FROM lines GROUP BY 1, 2
"""

PAYMENT_METHOD_DAILY_MIX_SQL = SILVER_CTES_SQL + r"""
, mix AS (
  SELECT CAST(order_timestamp AS DATE) AS order_date,
         lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) AS method,
         count(DISTINCT order_id) AS orders,
         CAST(sum(item_quantity * item_price) AS BIGINT) AS revenue
  FROM lines GROUP BY 1, 2)
SELECT order_date, method, orders, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY order_date) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY order_date) END AS share
FROM mix
"""

ORDER_STATUS_COUNTS_SQL = SILVER_CTES_SQL + r"""
, per_order AS (
  SELECT order_id, lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) AS status,
         (SELECT sum(x.quantity * x.price) FROM unnest(items) AS t(x)) AS value
  FROM latest_orders)
SELECT status, count(*) AS orders, CAST(sum(value) AS BIGINT) AS revenue
FROM per_order GROUP BY status
"""

TOP_CUSTOMERS_BY_AMOUNT_SQL = SILVER_CTES_SQL + """
, per_customer AS (
  SELECT customer_id, CAST(coalesce(sum(item_quantity * item_price), 0) AS BIGINT) AS amount,
         count(DISTINCT order_id) AS orders
  FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(rank AS INTEGER) AS rank, customer_id, amount, orders FROM (
  SELECT row_number() OVER (ORDER BY amount DESC, customer_id) AS rank, *
  FROM per_customer) WHERE rank <= 100
"""

TOP_ITEMS_BY_REVENUE_SQL = SILVER_CTES_SQL + """
, per_item AS (
  SELECT item_category, item_id,
         CAST(coalesce(sum(item_quantity * item_price), 0) AS BIGINT) AS revenue,
         CAST(coalesce(sum(item_quantity), 0) AS BIGINT) AS units
  FROM lines WHERE item_id IS NOT NULL GROUP BY 1, 2)
SELECT item_category, CAST(rank AS INTEGER) AS rank, item_id, revenue, units FROM (
  SELECT row_number() OVER (PARTITION BY item_category ORDER BY revenue DESC, item_id) AS rank,
         * FROM per_item) WHERE rank <= 10
"""

ORDER_VALUE_BANDS_SQL = SILVER_CTES_SQL + """
, vals AS (
  SELECT (SELECT coalesce(sum(x.quantity * x.price), 0) FROM unnest(items) AS t(x)) AS value
  FROM latest_orders WHERE len(coalesce(items, [])) > 0)
SELECT CASE WHEN value >= 1000 THEN '1000+' WHEN value >= 500 THEN '500-999'
            WHEN value >= 250 THEN '250-499' WHEN value >= 100 THEN '100-249'
            WHEN value >= 50 THEN '50-99' ELSE '0-49' END AS band,
       count(*) AS orders, CAST(sum(value) AS BIGINT) AS revenue
FROM vals GROUP BY 1
"""

GOLD_RECONCILIATION_SQL = SILVER_CTES_SQL + """
, amounts AS (
  SELECT CAST(order_timestamp AS DATE) AS order_date, customer_id, 1 AS line,
         item_price * item_quantity AS amount, NULL AS amount_once FROM lines
  UNION ALL
  SELECT CAST(order_timestamp AS DATE), customer_id, 0, NULL, it.price * it.quantity
  FROM (SELECT *, unnest(items) AS it FROM latest_orders)
)
SELECT order_date,
       CASE WHEN customer_id IS NULL OR customer_id NOT IN
                 (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL)
              THEN 'never_delivered'
            WHEN customer_id NOT IN
                 (SELECT customer_id FROM silver_customers WHERE customer_id IS NOT NULL)
              THEN 'not_accepted'
            WHEN customer_id NOT IN
                 (SELECT customer_id FROM current_addresses WHERE customer_id IS NOT NULL)
              THEN 'no_address'
            ELSE 'in_summary' END AS outcome,
       CAST(sum(line) AS BIGINT) AS lines, CAST(sum(amount) AS BIGINT) AS revenue,
       CAST(sum(amount_once) AS BIGINT) AS revenue_once
FROM amounts GROUP BY 1, 2 HAVING sum(line) > 0
"""
