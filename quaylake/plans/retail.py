"""The retail load's tables as DataFrame functions.

bronze (raw rows + lineage) -> silver clean (typed, validated) -> silver keyed
(latest-value customers, address history, flat order lines) -> gold summaries.

Every function here is ``DataFrame -> DataFrame``; the batch jobs and the incremental
streaming pipeline share them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.functions.columns import iso_date, iso_timestamp
from quaylake.operators import changes, orders
from quaylake.operators.quality import DROP, FAIL, WARN, QualityRuleViolation, Rule, RuleSet
from quaylake.session import use_utc
from quaylake.sources import tables

# The thirteen quality rules of the load, with their names as published (including
# the spellings "valied_customer", "valied_postcode" and "valid_payment_methos").
CUSTOMER_RULES = RuleSet("silver_customers_clean", (
    Rule("valid_cust_id", "customer_id IS NOT NULL", FAIL),
    Rule("valid_cust_name", "customer_name IS NOT NULL", DROP),
    Rule("valid_email", "email IS NOT NULL", WARN),
    Rule("valid_telephone", "LENGTH(telephone) >= 10", WARN),
    Rule("valid_date_of_birth", "date_of_birth > DATE'1920-01-01'", WARN),
))
ORDER_RULES = RuleSet("silver_orders_clean", (
    Rule("valid_customer_id", "customer_id IS NOT NULL", FAIL),
    Rule("valid_order_id", "order_id IS NOT NULL", FAIL),
    Rule("valid_order_status",
         "order_status IN ('pending', 'shipping', 'cancelled', 'completed')", WARN),
    Rule("valid_payment_methos",
         "payment_method IN ('Bank transfer', 'Paypal', 'credit card')", WARN),
))
ORDER_LINE_RULES = RuleSet("silver_orders", (
    Rule("valid_item_id", "item_id IS NOT NULL", FAIL),
))
ADDRESS_RULES = RuleSet("silver_addresses_clean", (
    Rule("valied_customer", "customer_id IS NOT NULL", FAIL),
    Rule("valid_address", "address_line_1 IS NOT NULL", DROP),
    Rule("valied_postcode", "LENGTH(postcode) = 5", WARN),
))
ALL_RULE_SETS = (CUSTOMER_RULES, ORDER_RULES, ORDER_LINE_RULES, ADDRESS_RULES)

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "date_of_birth", "email", "telephone",
                    "created_date"]
CUSTOMER_TIE_BREAK = ["customer_name", "date_of_birth", "email", "telephone"]
ADDRESS_COLUMNS = ["customer_id", "address_line_1", "city", "state", "postcode",
                   "created_date"]
ADDRESS_TIE_BREAK = ["address_line_1", "city", "state", "postcode"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_timestamp", "order_status",
                 "payment_method", "items"]


# --- silver clean: typed projections; rules are evaluated on these output columns ---

def typed_customers(bronze: DataFrame, *extra: str) -> DataFrame:
    """Clean customer columns; ``extra`` bronze columns (e.g. lineage) are carried along."""
    return bronze.select(
        F.col("customer_id").cast("bigint").alias("customer_id"), "customer_name",
        iso_date("date_of_birth").alias("date_of_birth"), "email", "telephone",
        iso_date("created_date").alias("created_date"), *extra)


def typed_orders(bronze: DataFrame, *extra: str) -> DataFrame:
    """Clean order columns: ids as bigint, order time as a UTC timestamp, items as delivered."""
    return bronze.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        iso_timestamp("order_timestamp").alias("order_timestamp"),
        "order_status", "payment_method", "items", *extra)


def typed_addresses(bronze: DataFrame, *extra: str) -> DataFrame:
    """Clean address columns: postcode kept as text, created_date as a date."""
    return bronze.select(
        F.col("customer_id").cast("bigint").alias("customer_id"), "address_line_1", "city",
        "state", F.col("postcode").cast("string").alias("postcode"),
        iso_date("created_date").alias("created_date"), *extra)


# --- silver keyed tables ---

def latest_customers(clean_customers: DataFrame) -> DataFrame:
    """silver_customers: latest row per customer_id by created_date (SCD type 1)."""
    return changes.latest_per_key(clean_customers, ["customer_id"], "created_date",
                                  CUSTOMER_TIE_BREAK, CUSTOMER_COLUMNS)


def customer_history(clean_customers: DataFrame) -> DataFrame:
    """Full history of customer contact details (SCD type 2)."""
    return changes.version_history(clean_customers, ["customer_id"], "created_date",
                                   CUSTOMER_TIE_BREAK, CUSTOMER_COLUMNS)


def address_history(clean_addresses: DataFrame) -> DataFrame:
    """silver_addresses: full address history per customer (SCD type 2)."""
    return changes.version_history(clean_addresses, ["customer_id"], "created_date",
                                   ADDRESS_TIE_BREAK, ADDRESS_COLUMNS)


def current_addresses(history: DataFrame) -> DataFrame:
    """The open version of each customer's address history."""
    return changes.open_versions(history, ADDRESS_COLUMNS)


def order_lines(clean_orders: DataFrame) -> DataFrame:
    """silver_orders: one row per order line."""
    return orders.flatten_order_lines(clean_orders)


def enforce_order_rules(typed: DataFrame) -> None:
    """Raise on a broken fail rule of orders or order lines, with one aggregate.

    The per-line rule is counted on the items arrays (``size(filter(...))``), which
    equals counting exploded lines, so the largest table is scanned once for both.
    """
    row = typed.agg(*fail_rule_counts(ORDER_RULES), *line_rule_counts()).first()
    for rules in (ORDER_RULES, ORDER_LINE_RULES):
        broken = {r.name: int(row[r.name]) for r in rules.fail_rules() if row[r.name]}
        if broken:
            raise QualityRuleViolation(rules.table, broken)


def fail_rule_counts(rules: RuleSet) -> list:
    """Aggregate expressions counting violations of each fail rule of ``rules``."""
    return [F.count_if(~r.passed()).alias(r.name) for r in rules.fail_rules()]


def line_rule_counts() -> list:
    """The per-line fail rule counted on order rows (elements with a null item id)."""
    items = F.coalesce(F.col("items"), F.array())
    return [F.coalesce(F.sum(F.size(F.filter(items, lambda x: x["item_id"].isNull()))),
                       F.lit(0)).alias(ORDER_LINE_RULES.rules[0].name)]


@dataclass
class RetailFeeds:
    """The three delivered feeds of a folder of tables, and the silver frames over them.

    Frames are built lazily and memoised per instance, so a job that needs the same
    frame twice plans it once.  ``checks`` says when the fail rules are checked:

    * ``"none"``: not at all (exploration over data already validated);
    * ``"before"``: one aggregate per table the first time it is used, raising before
      anything downstream runs;
    * ``"during"``: counted with ``DataFrame.observe`` inside the job's own pass, so no
      table is scanned twice; the job stages its output, calls ``raise_on_failures``
      and publishes only when no fail rule was broken.
    """

    spark: SparkSession
    root: str
    checks: str = "none"
    _memo: dict = field(default_factory=dict, repr=False)
    _observed: list = field(default_factory=list, repr=False)

    def __post_init__(self):
        if self.checks not in ("none", "before", "during"):
            raise ValueError(f"unknown checks mode {self.checks!r}")
        use_utc(self.spark)

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def table(self, name: str) -> DataFrame:
        return self._get(f"table:{name}", lambda: tables.read_table(self.spark, self.root, name))

    @property
    def customer_feed(self) -> DataFrame:
        return self.table(tables.CUSTOMER_FEED)

    @property
    def address_feed(self) -> DataFrame:
        return self.table(tables.ADDRESS_FEED)

    @property
    def order_feed(self) -> DataFrame:
        return self.table(tables.ORDER_FEED)

    def _observe(self, df: DataFrame, sets: tuple[RuleSet, ...], exprs: list) -> DataFrame:
        from pyspark.sql import Observation
        obs = Observation(f"fail_rules_{len(self._observed)}_{sets[0].table}")
        self._observed.append((sets, obs))
        return df.observe(obs, *exprs)

    def raise_on_failures(self) -> None:
        """After the job's action: raise if any observed fail rule was broken."""
        for sets, obs in self._observed:
            counts = obs.get
            for rules in sets:
                broken = {r.name: int(counts[r.name]) for r in rules.fail_rules()
                          if counts.get(r.name)}
                if broken:
                    raise QualityRuleViolation(rules.table, broken)

    def _checked(self, rules: RuleSet, df: DataFrame) -> DataFrame:
        if self.checks == "before":
            rules.enforce(df)
        elif self.checks == "during":
            df = self._observe(df, (rules,), fail_rule_counts(rules))
        return df

    def clean_customers(self) -> DataFrame:
        return self._get("clean_customers", lambda: CUSTOMER_RULES.keep_valid(
            self._checked(CUSTOMER_RULES, typed_customers(self.customer_feed))))

    def _checked_orders(self, typed: DataFrame) -> DataFrame:
        """Check the order rules and the per-line rule in one pass over the order feed."""
        if self.checks == "before":
            enforce_order_rules(typed)
        elif self.checks == "during":
            typed = self._observe(typed, (ORDER_RULES, ORDER_LINE_RULES),
                                  fail_rule_counts(ORDER_RULES) + line_rule_counts())
        return typed

    def clean_orders(self) -> DataFrame:
        return self._get("clean_orders", lambda: ORDER_RULES.keep_valid(
            self._checked_orders(typed_orders(self.order_feed))))

    def clean_addresses(self) -> DataFrame:
        return self._get("clean_addresses", lambda: ADDRESS_RULES.keep_valid(
            self._checked(ADDRESS_RULES, typed_addresses(self.address_feed))))

    def order_lines(self) -> DataFrame:
        return self._get("order_lines", lambda: order_lines(self.clean_orders()))

    def silver_customers(self) -> DataFrame:
        return self._get("silver_customers", lambda: latest_customers(self.clean_customers()))

    def customer_history(self) -> DataFrame:
        return self._get("customer_history", lambda: customer_history(self.clean_customers()))

    def address_history(self) -> DataFrame:
        return self._get("address_history", lambda: address_history(self.clean_addresses()))

    def current_addresses(self) -> DataFrame:
        return self._get("current_addresses",
                         lambda: current_addresses(self.address_history()))

    def latest_orders(self, with_items: bool = True) -> DataFrame:
        """One row per order: its latest delivered copy (see ``orders.latest_order_copies``)."""
        return self._get(f"latest_orders_{with_items}",
                         lambda: orders.latest_order_copies(self.order_feed, with_items))


# DuckDB statement of the silver tables over the delivered feeds, used by the tests as
# an independent statement of what the Spark plans compute.  Each query's reference
# SQL appends its own SELECT to these common table expressions.
SILVER_CTES_SQL = r"""
WITH clean_customers AS (
  SELECT customer_id, customer_name,
         CASE WHEN regexp_matches(date_of_birth, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_cast(date_of_birth AS DATE) END AS date_of_birth,
         email, telephone,
         CASE WHEN regexp_matches(created_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_cast(created_date AS DATE) END AS created_date,
         source_file
  FROM customer_feed WHERE customer_name IS NOT NULL
), clean_addresses AS (
  SELECT customer_id, address_line_1, city, state, CAST(postcode AS VARCHAR) AS postcode,
         CASE WHEN regexp_matches(created_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_cast(created_date AS DATE) END AS created_date,
         source_file
  FROM address_feed WHERE address_line_1 IS NOT NULL
), clean_orders AS (
  SELECT order_id, customer_id,
         CASE WHEN regexp_matches(order_timestamp,
                   '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_timestamp,
         order_status, payment_method, items, source_file
  FROM order_feed
), lines AS (
  SELECT order_id, customer_id, order_timestamp, order_status, payment_method,
         it.item_id AS item_id, it.name AS item_name, it.price AS item_price,
         it.quantity AS item_quantity, it.category AS item_category
  FROM (SELECT *, unnest(items) AS it FROM clean_orders)
), silver_customers AS (
  SELECT customer_id, customer_name, date_of_birth, email, telephone, created_date FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_date DESC,
             customer_name DESC NULLS LAST, date_of_birth DESC NULLS LAST,
             email DESC NULLS LAST, telephone DESC NULLS LAST) AS rn
    FROM clean_customers WHERE created_date IS NOT NULL) WHERE rn = 1
), address_versions AS (
  SELECT customer_id, address_line_1, city, state, postcode, created_date FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, created_date ORDER BY
             address_line_1 DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
             postcode DESC NULLS LAST) AS rn
    FROM clean_addresses WHERE created_date IS NOT NULL) WHERE rn = 1
), silver_addresses AS (
  SELECT *, created_date AS __START_AT,
         lead(created_date) OVER (PARTITION BY customer_id ORDER BY created_date) AS __END_AT
  FROM address_versions
), current_addresses AS (
  SELECT customer_id, address_line_1, city, state, postcode, created_date
  FROM silver_addresses WHERE __END_AT IS NULL
), customer_versions AS (
  SELECT customer_id, customer_name, date_of_birth, email, telephone, created_date FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, created_date ORDER BY
             customer_name DESC NULLS LAST, date_of_birth DESC NULLS LAST,
             email DESC NULLS LAST, telephone DESC NULLS LAST) AS rn
    FROM clean_customers WHERE created_date IS NOT NULL) WHERE rn = 1
), customer_history AS (
  SELECT *, created_date AS __START_AT,
         lead(created_date) OVER (PARTITION BY customer_id ORDER BY created_date) AS __END_AT
  FROM customer_versions
), latest_orders AS (
  SELECT order_id, customer_id,
         CASE WHEN regexp_matches(order_timestamp,
                   '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_timestamp,
         order_status, payment_method, items, source_file, copies FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS copies,
           row_number() OVER (PARTITION BY order_id ORDER BY source_file DESC,
             order_status DESC NULLS LAST, payment_method DESC NULLS LAST,
             order_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST,
             items DESC NULLS LAST) AS rn
    FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1
)
"""
