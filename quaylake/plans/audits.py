"""Audits of delivered data: rule metrics and violations, repeated and orphan orders,
missing dimension rows, postcode shapes, contact completeness and change histories.

Each ``<name>_job(spark, root)`` reads the delivered tables under ``root`` (a folder of
``<table>.parquet`` datasets) and returns the result of the query ``<name>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.operators import changes
from quaylake.operators.orders import flatten_order_lines
from quaylake.operators.quality import RuleSet
from quaylake.plans import retail
from quaylake.plans.retail import SILVER_CTES_SQL, RetailFeeds


# --- quality rules -----------------------------------------------------------------

def _line_rule_counts(orders: DataFrame, *keys: str) -> DataFrame:
    """Evaluated and failed counts of the per-line rule without exploding the lines.

    Each order row contributes ``size(items)`` evaluated lines and the number of its
    elements with a null item_id as failures; summing these per group is the same as
    exploding and counting, and keeps every order row's group even when it has no line.
    """
    items = F.coalesce(F.col("items"), F.array())
    rule = retail.ORDER_LINE_RULES.rules[0]
    counted = orders.groupBy(*keys).agg(
        F.sum(F.size(items)).cast("bigint").alias("_n"),
        *[c.cast("bigint").alias("_f") for c in retail.line_rule_counts()])
    return counted.select(*keys, F.lit(retail.ORDER_LINE_RULES.table).alias("table_name"),
                          F.lit(rule.name).alias("rule"), F.lit(rule.action).alias("action"),
                          F.coalesce("_n", F.lit(0).cast("bigint")).alias("_total"),
                          F.coalesce("_f", F.lit(0).cast("bigint")).alias("_failed"))


def quality_rule_metrics(feeds: RetailFeeds) -> DataFrame:
    """Passing and violating records for each of the thirteen rules, before any drop."""
    customers = retail.CUSTOMER_RULES.metrics(retail.typed_customers(feeds.customer_feed))
    orders = retail.typed_orders(feeds.order_feed)
    order_metrics = retail.ORDER_RULES.metrics(orders)
    lines = _line_rule_counts(orders).select(
        "table_name", "rule", "action",
        (F.col("_total") - F.col("_failed")).alias("passed_records"),
        F.col("_failed").alias("failed_records"))
    addresses = retail.ADDRESS_RULES.metrics(retail.typed_addresses(feeds.address_feed))
    return customers.unionByName(order_metrics).unionByName(lines).unionByName(addresses)


def rule_violation_rows(feeds: RetailFeeds) -> DataFrame:
    """One row per input row and rule broken, with its key and source file."""
    def shaped(rules: RuleSet, df: DataFrame, key: str) -> DataFrame:
        return (rules.violations(df, key, "source_file")
                .select("table_name", "rule", "action",
                        F.col(key).cast("bigint").alias("key_value"), "source_file"))

    customers = shaped(retail.CUSTOMER_RULES,
                       retail.typed_customers(feeds.customer_feed, "source_file"),
                       "customer_id")
    orders = retail.typed_orders(feeds.order_feed, "source_file")
    order_rows = shaped(retail.ORDER_RULES, orders, "order_id")
    lines = shaped(retail.ORDER_LINE_RULES, flatten_order_lines(orders, "source_file"),
                   "order_id")
    addresses = shaped(retail.ADDRESS_RULES,
                       retail.typed_addresses(feeds.address_feed, "source_file"),
                       "customer_id")
    return customers.unionByName(order_rows).unionByName(lines).unionByName(addresses)


def rule_metrics_by_delivery(feeds: RetailFeeds) -> DataFrame:
    """Per delivered file and rule of its table: evaluated and violating records."""
    def shaped(df: DataFrame) -> DataFrame:
        return df.select("source_file", "table_name", "rule", "action",
                         F.col("evaluated").cast("bigint"), F.col("failed").cast("bigint"))

    customers = retail.CUSTOMER_RULES.metrics_by(
        retail.typed_customers(feeds.customer_feed, "source_file"), "source_file")
    orders = retail.typed_orders(feeds.order_feed, "source_file")
    order_metrics = retail.ORDER_RULES.metrics_by(orders, "source_file")
    lines = _line_rule_counts(orders, "source_file").select(
        "source_file", "table_name", "rule", "action", F.col("_total").alias("evaluated"),
        F.col("_failed").alias("failed"))
    addresses = retail.ADDRESS_RULES.metrics_by(
        retail.typed_addresses(feeds.address_feed, "source_file"), "source_file")
    return (shaped(customers).unionByName(shaped(order_metrics)).unionByName(shaped(lines))
            .unionByName(shaped(addresses)))


def delivery_row_counts(feeds: RetailFeeds) -> DataFrame:
    """Rows, distinct customers and distinct keys per feed and delivered file."""
    def counts(df: DataFrame, feed: str, key: str) -> DataFrame:
        return (df.groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_distinct("customer_id").alias("distinct_customers"),
                     F.count_distinct(key).alias("distinct_keys"))
                .select(F.lit(feed).alias("feed"), "source_file", "rows",
                        "distinct_customers", "distinct_keys"))

    return (counts(feeds.customer_feed, "customers", "customer_id")
            .unionByName(counts(feeds.address_feed, "addresses", "customer_id"))
            .unionByName(counts(feeds.order_feed, "orders", "order_id")))


# --- orders --------------------------------------------------------------------------

def repeated_order_report(order_feed: DataFrame) -> DataFrame:
    """Orders delivered more than once: copies, files, exact repeat or not, statuses.

    ``identical`` compares the least and greatest whole row of the order: under Spark's
    total order on structs (nulls equal to nulls) they are equal exactly when every
    copy is the same.  Copies of one order are bounded by the number of deliveries,
    so the status set per order is small.
    """
    row = F.struct(*[F.col(c) for c in order_feed.columns])
    return (order_feed.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("source_file").alias("files"),
                 F.min(row).alias("_lo"), F.max(row).alias("_hi"),
                 F.array_sort(F.collect_set("order_status")).alias("statuses"))
            .where(F.col("copies") >= 2)
            .select("order_id", "copies", "files",
                    (F.col("_lo") == F.col("_hi")).alias("identical"), "statuses"))


def orphan_orders(latest_orders: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Orders whose buyer is null or never delivered in the customer feed."""
    known = customer_feed.select("customer_id").where(F.col("customer_id").isNotNull())
    return (latest_orders.join(known.distinct(), "customer_id", "left_anti")
            .select("order_id", "customer_id", "order_timestamp",
                    F.size(F.coalesce("items", F.array())).alias("lines")))


def customers_without_orders(customers: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Current customers with no delivered order.

    The order side is reduced to distinct buyer ids first (a map-side combined
    aggregate), so a reseller's many orders become one row before the anti-join.
    """
    buyers = (order_feed.select("customer_id").where(F.col("customer_id").isNotNull())
              .distinct())
    return (customers.join(buyers, "customer_id", "left_anti")
            .select("customer_id", "customer_name", "email", "created_date"))


def customers_without_address(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Current customers with no current address; they drop out of the customer summary."""
    return (customers.join(addresses.select("customer_id"), "customer_id", "left_anti")
            .select("customer_id", "customer_name", "created_date"))


def address_at_order_time(latest_orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with the address version valid on its UTC order date.

    An equi-join on customer_id with a range condition on the version interval; at
    most one version matches.  The hot reseller's orders meet only that customer's few
    versions, and AQE's skew-join handling splits its partition on the order side.
    """
    o = latest_orders.select("order_id", "customer_id",
                             F.to_date("order_timestamp").alias("order_date"))
    h = history.select(F.col("customer_id").alias("_cid"), "address_line_1", "city", "state",
                       "postcode", F.col(changes.START_AT).alias("version_start"),
                       F.col(changes.END_AT).alias("_end"))
    cond = ((o["customer_id"] == h["_cid"]) & (h["version_start"] <= o["order_date"])
            & (h["_end"].isNull() | (o["order_date"] < h["_end"])))
    return o.join(h, cond, "left").select("order_id", "customer_id", "order_date",
                                          "address_line_1", "city", "state", "postcode",
                                          "version_start")


# --- addresses and contacts ------------------------------------------------------------

# Postcode shapes: five ASCII digits, four digits, and ZIP+4 (five, hyphen, four).
POSTCODE_SHAPES = [("five_digits", "[0-9]{5}"), ("four_digits", "[0-9]{4}"),
                   ("zip_plus_four", "[0-9]{5}-[0-9]{4}")]


def postcode_class(c) -> F.Column:
    """Shape class of a postcode: five or four digits, ZIP+4, padded, missing or other."""
    c = F.col(c) if isinstance(c, str) else c
    cls = F.when(c.isNull() | (c == ""), F.lit("missing"))
    for name, shape in POSTCODE_SHAPES:
        cls = cls.when(c.rlike(rf"^{shape}\z"), F.lit(name))
    padded = "|".join(shape for _, shape in POSTCODE_SHAPES)
    return cls.when(c.rlike(rf"^\s*({padded})\s*\z"), F.lit("padded")).otherwise(F.lit("other"))


def postcode_quality_report(address_feed: DataFrame) -> DataFrame:
    """Rows, customers and rule passes per postcode shape class, over every delivered row."""
    pc = F.col("postcode").cast("string")
    return (address_feed.groupBy(postcode_class(pc).alias("class"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.count_if(F.length(pc) == 5).alias("passes_rule")))


def contact_completeness(customer_feed: DataFrame) -> DataFrame:
    """Per delivered customer file: missing names, emails and telephones, short
    telephones, and the share of complete rows."""
    tel_ok = F.coalesce(F.length("telephone") >= 10, F.lit(False))
    complete = F.col("customer_name").isNotNull() & F.col("email").isNotNull() & tel_ok
    return (customer_feed.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("customer_name").isNull()).alias("missing_name"),
                 F.count_if(F.col("email").isNull()).alias("missing_email"),
                 F.count_if(F.col("telephone").isNull()).alias("missing_telephone"),
                 F.count_if(F.length("telephone") < 10).alias("short_telephone"),
                 F.count_if(complete).alias("_complete"))
            .select("source_file", "rows", "missing_name", "missing_email",
                    "missing_telephone", "short_telephone",
                    (F.col("_complete") / F.col("rows")).alias("complete_share")))


def address_move_counts(history: DataFrame) -> DataFrame:
    """Per customer: address versions, distinct cities, first start and the open version's start."""
    start, end = F.col(changes.START_AT), F.col(changes.END_AT)
    return (history.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_distinct("city").alias("cities"),
                 F.min(start).alias("first_start"),
                 F.max(F.when(end.isNull(), start)).alias("current_start")))


CONTACT_FIELDS = ["customer_name", "date_of_birth", "email", "telephone"]


def customer_change_log(history: DataFrame) -> DataFrame:
    """For each customer version after the first, the contact fields that changed.

    ``lag`` over the versions of one customer: one row per distinct created_date, so
    the window group is bounded by the calendar.
    """
    w = Window.partitionBy("customer_id").orderBy(changes.START_AT)
    prev = {c: F.lag(c).over(w) for c in CONTACT_FIELDS + [changes.START_AT]}
    changed = F.array(*[F.when(~F.col(c).eqNullSafe(prev[c]), F.lit(c))
                        for c in CONTACT_FIELDS])
    return (history.select("customer_id", changes.START_AT,
                           prev[changes.START_AT].alias("previous_start"),
                           F.filter(changed, lambda x: x.isNotNull()).alias("changed_fields"))
            .where(F.col("previous_start").isNotNull()))


def ignored_stale_changes(feeds: RetailFeeds) -> DataFrame:
    """Clean customer rows that arrived after a newer change for the same customer."""
    clean = retail.CUSTOMER_RULES.keep_valid(
        retail.typed_customers(feeds.customer_feed, "source_file"))
    return (changes.stale_changes(clean, ["customer_id"], "created_date", "source_file")
            .select("customer_id", "source_file", "created_date", "newest_seen"))


# --- jobs ------------------------------------------------------------------------------

def quality_rule_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return quality_rule_metrics(RetailFeeds(spark, root))


def rule_violation_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return rule_violation_rows(RetailFeeds(spark, root))


def rule_metrics_by_delivery_job(spark: SparkSession, root: str) -> DataFrame:
    return rule_metrics_by_delivery(RetailFeeds(spark, root))


def delivery_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_row_counts(RetailFeeds(spark, root))


def order_dedup_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return RetailFeeds(spark, root).latest_orders()


def repeated_order_report_job(spark: SparkSession, root: str) -> DataFrame:
    return repeated_order_report(RetailFeeds(spark, root).order_feed)


def orphan_orders_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = RetailFeeds(spark, root)
    return orphan_orders(feeds.latest_orders(), feeds.customer_feed)


def customers_without_orders_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = RetailFeeds(spark, root)
    return customers_without_orders(feeds.silver_customers(), feeds.order_feed)


def customers_without_address_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = RetailFeeds(spark, root)
    return customers_without_address(feeds.silver_customers(), feeds.current_addresses())


def address_at_order_time_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = RetailFeeds(spark, root)
    return address_at_order_time(feeds.latest_orders(with_items=False), feeds.address_history())


def postcode_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return postcode_quality_report(RetailFeeds(spark, root).address_feed)


def contact_completeness_job(spark: SparkSession, root: str) -> DataFrame:
    return contact_completeness(RetailFeeds(spark, root).customer_feed)


def address_move_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return address_move_counts(RetailFeeds(spark, root).address_history())


def customer_change_log_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_change_log(RetailFeeds(spark, root).customer_history())


def ignored_stale_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return ignored_stale_changes(RetailFeeds(spark, root))


def current_addresses_job(spark: SparkSession, root: str) -> DataFrame:
    return RetailFeeds(spark, root).current_addresses()


def customer_history_scd2_job(spark: SparkSession, root: str) -> DataFrame:
    return RetailFeeds(spark, root).customer_history()


# --- reference SQL (DuckDB) for the tests ------------------------------------------------

_TYPED_FEEDS_SQL = r"""
, tc AS (
  SELECT customer_id, customer_name, email, telephone, source_file,
         CASE WHEN regexp_matches(date_of_birth, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_cast(date_of_birth AS DATE) END AS date_of_birth
  FROM customer_feed
), ta AS (
  SELECT customer_id, address_line_1, CAST(postcode AS VARCHAR) AS postcode, source_file
  FROM address_feed
), tl AS (
  SELECT order_id, source_file, it.item_id AS item_id
  FROM (SELECT *, unnest(items) AS it FROM order_feed)
), checks AS (
  SELECT 'silver_customers_clean' t, 'valid_cust_id' r, 'fail' a, 1 o, customer_id k,
         source_file f, customer_id IS NOT NULL ok FROM tc
  UNION ALL SELECT 'silver_customers_clean', 'valid_cust_name', 'drop', 2, customer_id,
         source_file, customer_name IS NOT NULL FROM tc
  UNION ALL SELECT 'silver_customers_clean', 'valid_email', 'warn', 3, customer_id,
         source_file, email IS NOT NULL FROM tc
  UNION ALL SELECT 'silver_customers_clean', 'valid_telephone', 'warn', 4, customer_id,
         source_file, coalesce(length(telephone) >= 10, false) FROM tc
  UNION ALL SELECT 'silver_customers_clean', 'valid_date_of_birth', 'warn', 5, customer_id,
         source_file, coalesce(date_of_birth > DATE '1920-01-01', false) FROM tc
  UNION ALL SELECT 'silver_orders_clean', 'valid_customer_id', 'fail', 6, order_id,
         source_file, customer_id IS NOT NULL FROM order_feed
  UNION ALL SELECT 'silver_orders_clean', 'valid_order_id', 'fail', 7, order_id,
         source_file, order_id IS NOT NULL FROM order_feed
  UNION ALL SELECT 'silver_orders_clean', 'valid_order_status', 'warn', 8, order_id,
         source_file, coalesce(order_status IN ('pending', 'shipping', 'cancelled', 'completed'),
                               false) FROM order_feed
  UNION ALL SELECT 'silver_orders_clean', 'valid_payment_methos', 'warn', 9, order_id,
         source_file, coalesce(payment_method IN ('Bank transfer', 'Paypal', 'credit card'),
                               false) FROM order_feed
  UNION ALL SELECT 'silver_orders', 'valid_item_id', 'fail', 10, order_id, source_file,
         item_id IS NOT NULL FROM tl
  UNION ALL SELECT 'silver_addresses_clean', 'valied_customer', 'fail', 11, customer_id,
         source_file, customer_id IS NOT NULL FROM ta
  UNION ALL SELECT 'silver_addresses_clean', 'valid_address', 'drop', 12, customer_id,
         source_file, address_line_1 IS NOT NULL FROM ta
  UNION ALL SELECT 'silver_addresses_clean', 'valied_postcode', 'warn', 13, customer_id,
         source_file, coalesce(length(postcode) = 5, false) FROM ta
)
"""

QUALITY_RULE_METRICS_SQL = SILVER_CTES_SQL + _TYPED_FEEDS_SQL + """
SELECT t AS table_name, r AS rule, a AS action, CAST(count_if(ok) AS BIGINT) AS passed_records,
       CAST(count_if(NOT ok) AS BIGINT) AS failed_records
FROM checks GROUP BY t, r, a
"""

RULE_VIOLATION_ROWS_SQL = SILVER_CTES_SQL + _TYPED_FEEDS_SQL + """
SELECT t AS table_name, r AS rule, a AS action, k AS key_value, f AS source_file
FROM checks WHERE NOT ok
"""

RULE_METRICS_BY_DELIVERY_SQL = SILVER_CTES_SQL + _TYPED_FEEDS_SQL + """
, files AS (
  SELECT DISTINCT source_file, 'silver_customers_clean' t FROM customer_feed
  UNION SELECT DISTINCT source_file, 'silver_orders_clean' FROM order_feed
  UNION SELECT DISTINCT source_file, 'silver_orders' FROM order_feed
  UNION SELECT DISTINCT source_file, 'silver_addresses_clean' FROM address_feed
), rules AS (SELECT DISTINCT t, r, a FROM checks)
SELECT fl.source_file, fl.t AS table_name, rules.r AS rule, rules.a AS action,
       count(c.ok) AS evaluated, CAST(count_if(NOT c.ok) AS BIGINT) AS failed
FROM files fl JOIN rules ON fl.t = rules.t
LEFT JOIN checks c ON c.f = fl.source_file AND c.r = rules.r
GROUP BY ALL
"""

DELIVERY_ROW_COUNTS_SQL = """
SELECT 'customers' AS feed, source_file, count(*) AS rows,
       count(DISTINCT customer_id) AS distinct_customers,
       count(DISTINCT customer_id) AS distinct_keys FROM customer_feed GROUP BY source_file
UNION ALL
SELECT 'addresses', source_file, count(*), count(DISTINCT customer_id),
       count(DISTINCT customer_id) FROM address_feed GROUP BY source_file
UNION ALL
SELECT 'orders', source_file, count(*), count(DISTINCT customer_id),
       count(DISTINCT order_id) FROM order_feed GROUP BY source_file
"""

ORDER_DEDUP_LATEST_SQL = SILVER_CTES_SQL + """
SELECT order_id, customer_id, order_timestamp, order_status, payment_method, items,
       source_file, copies FROM latest_orders
"""

REPEATED_ORDER_REPORT_SQL = """
SELECT order_id, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(DISTINCT (order_id, customer_id, order_timestamp, payment_method, items,
                       order_status, source_file)) = 1 AS identical,
       coalesce(list_sort(list(DISTINCT order_status)
                          FILTER (WHERE order_status IS NOT NULL)), []) AS statuses
FROM order_feed WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2
"""

ORPHAN_ORDERS_SQL = SILVER_CTES_SQL + """
SELECT order_id, customer_id, order_timestamp, CAST(len(coalesce(items, [])) AS INTEGER) AS lines
FROM latest_orders o
WHERE customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customer_feed c WHERE c.customer_id = o.customer_id)
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = SILVER_CTES_SQL + """
SELECT customer_id, customer_name, email, created_date FROM silver_customers c
WHERE NOT EXISTS (SELECT 1 FROM order_feed o WHERE o.customer_id = c.customer_id)
"""

CUSTOMERS_WITHOUT_ADDRESS_SQL = SILVER_CTES_SQL + """
SELECT customer_id, customer_name, created_date FROM silver_customers c
WHERE NOT EXISTS (SELECT 1 FROM current_addresses a WHERE a.customer_id = c.customer_id)
"""

ADDRESS_AT_ORDER_TIME_SQL = SILVER_CTES_SQL + """
SELECT o.order_id, o.customer_id, CAST(o.order_timestamp AS DATE) AS order_date,
       h.address_line_1, h.city, h.state, h.postcode, h.__START_AT AS version_start
FROM latest_orders o LEFT JOIN silver_addresses h
  ON h.customer_id = o.customer_id AND h.__START_AT <= CAST(o.order_timestamp AS DATE)
 AND (h.__END_AT IS NULL OR CAST(o.order_timestamp AS DATE) < h.__END_AT)
"""

POSTCODE_QUALITY_REPORT_SQL = r"""
SELECT CASE WHEN p IS NULL OR p = '' THEN 'missing'
            WHEN regexp_matches(p, '^[0-9]{5}$') THEN 'five_digits'
            WHEN regexp_matches(p, '^[0-9]{4}$') THEN 'four_digits'
            WHEN regexp_matches(p, '^[0-9]{5}-[0-9]{4}$') THEN 'zip_plus_four'
            WHEN regexp_matches(p, '^\s*([0-9]{5}|[0-9]{4}|[0-9]{5}-[0-9]{4})\s*$') THEN 'padded'
            ELSE 'other' END AS class,
       count(*) AS rows, count(DISTINCT customer_id) AS customers,
       CAST(count_if(coalesce(length(p) = 5, false)) AS BIGINT) AS passes_rule
FROM (SELECT customer_id, CAST(postcode AS VARCHAR) AS p FROM address_feed)
GROUP BY 1
"""

CONTACT_COMPLETENESS_SQL = """
SELECT source_file, count(*) AS rows,
       CAST(count_if(customer_name IS NULL) AS BIGINT) AS missing_name,
       CAST(count_if(email IS NULL) AS BIGINT) AS missing_email,
       CAST(count_if(telephone IS NULL) AS BIGINT) AS missing_telephone,
       CAST(count_if(coalesce(length(telephone) < 10, false)) AS BIGINT) AS short_telephone,
       count_if(customer_name IS NOT NULL AND email IS NOT NULL
                AND coalesce(length(telephone) >= 10, false)) / count(*) AS complete_share
FROM customer_feed GROUP BY source_file
"""

ADDRESS_MOVE_COUNTS_SQL = SILVER_CTES_SQL + """
SELECT customer_id, count(*) AS versions, count(DISTINCT city) AS cities,
       min(__START_AT) AS first_start, max(__START_AT) FILTER (WHERE __END_AT IS NULL)
         AS current_start
FROM silver_addresses GROUP BY customer_id
"""

CUSTOMER_CHANGE_LOG_SQL = SILVER_CTES_SQL + """
, prev AS (
  SELECT *, lag(customer_name) OVER w AS p_name, lag(date_of_birth) OVER w AS p_dob,
         lag(email) OVER w AS p_email, lag(telephone) OVER w AS p_tel,
         lag(__START_AT) OVER w AS previous_start
  FROM customer_history WINDOW w AS (PARTITION BY customer_id ORDER BY __START_AT))
SELECT customer_id, __START_AT, previous_start,
       list_filter([CASE WHEN customer_name IS DISTINCT FROM p_name THEN 'customer_name' END,
                    CASE WHEN date_of_birth IS DISTINCT FROM p_dob THEN 'date_of_birth' END,
                    CASE WHEN email IS DISTINCT FROM p_email THEN 'email' END,
                    CASE WHEN telephone IS DISTINCT FROM p_tel THEN 'telephone' END],
                   lambda x: x IS NOT NULL) AS changed_fields
FROM prev WHERE previous_start IS NOT NULL
"""

IGNORED_STALE_CHANGES_SQL = SILVER_CTES_SQL + """
SELECT c.customer_id, c.source_file, c.created_date, s.newest_seen FROM clean_customers c
JOIN LATERAL (SELECT max(e.created_date) AS newest_seen FROM clean_customers e
              WHERE e.customer_id = c.customer_id AND e.source_file < c.source_file) s ON true
WHERE c.created_date IS NOT NULL AND s.newest_seen > c.created_date
"""

CURRENT_ADDRESSES_SQL = SILVER_CTES_SQL + "SELECT * FROM current_addresses"

CUSTOMER_HISTORY_SCD2_SQL = SILVER_CTES_SQL + "SELECT * FROM customer_history"
