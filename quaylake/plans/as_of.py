"""The customer order summary as it stood after each delivery.

A delivery is all rows from files with one date in their names. Per customer, the rows are first reduced to
one for each delivery that brought any. A running window over these gives the summary row after each, and only
those that differ from the one before are kept, each with the time it stood. So a single pass gives
the summary for every delivery, and a window holds at most one row per delivery, whatever a customer orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.functions.columns import line_amount
from quaylake.operators.orders import flatten_order_lines
from quaylake.plans import retail
from quaylake.plans.gold import SUMMARY_COLUMNS
from quaylake.session import use_utc
from quaylake.sources import tables


def delivery_of(source_file: str) -> Column:
    """The date in a file's name; null where there is none."""
    name = F.regexp_extract(source_file, r"(\d{4}-\d{2}-\d{2})[^/]*$", 1)
    return F.try_to_date(name)


def _latest_of_delivery(changes: DataFrame, tie_break: list[str], name: str) -> DataFrame:
    """The winning change of each customer and delivery: the latest, of equal ones the greatest."""
    return (changes.where("created_date IS NOT NULL").groupBy("customer_id", "delivery")
            .agg(F.max(F.struct("created_date", *tie_break)).alias(name)))


def _order_measures(lines: DataFrame) -> DataFrame:
    """What each delivery adds to a customer's order measures; an order is new in its first delivery."""
    day = F.to_date("order_timestamp")
    per_order = lines.groupBy("customer_id", "order_id", "delivery").agg(
        F.sum("item_quantity").alias("units"), F.sum(line_amount("item_quantity", "item_price")).alias("amount"),
        F.min(day).alias("first"), F.max(day).alias("last"))
    earlier = Window.partitionBy("customer_id", "order_id").orderBy("delivery")
    return (per_order.withColumn("new", (F.row_number().over(earlier) == 1).cast("long"))
            .groupBy("customer_id", "delivery").agg(
                F.sum("new").alias("orders"), F.sum("units").alias("units"), F.sum("amount").alias("amount"),
                F.min("first").alias("first"), F.max("last").alias("last")))


def summary_history(customers: DataFrame, addresses: DataFrame, lines: DataFrame) -> DataFrame:
    """Each state of a customer's summary row, from checked customers, addresses and order lines.

    All three need a ``delivery`` date. ``from_delivery`` is the first delivery after which the row stood,
    ``to_delivery`` the one that changed it, or null. The rows with from_delivery <= D and
    to_delivery null or > D are the summary as of delivery D.
    """
    events = (_latest_of_delivery(customers, retail.CUSTOMER_TIE_BREAK, "customer")
              .join(_latest_of_delivery(addresses, retail.ADDRESS_TIE_BREAK, "address"),
                    ["customer_id", "delivery"], "full")
              .join(_order_measures(lines), ["customer_id", "delivery"], "full"))
    so_far = (Window.partitionBy("customer_id").orderBy("delivery")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = events.select(
        "customer_id", "delivery", F.max("customer").over(so_far).alias("customer"),
        F.max("address").over(so_far).alias("address"), F.sum("orders").over(so_far).alias("total_orders"),
        F.sum("units").over(so_far).alias("total_items_ordered"),
        F.sum("amount").over(so_far).alias("total_order_amount"),
        F.min("first").over(so_far).alias("first_order_date"), F.max("last").over(so_far).alias("last_order_date"))
    whole = running.where("customer IS NOT NULL AND address IS NOT NULL AND total_orders IS NOT NULL")
    measures = ["total_orders", "total_items_ordered", "total_order_amount", "first_order_date", "last_order_date"]
    details = {name: F.col("customer" if name in retail.CUSTOMER_TIE_BREAK else "address")[name]
               for name in SUMMARY_COLUMNS[1:]}
    rows = whole.select("customer_id", "delivery", *[column.alias(name) for name, column in details.items()],
                        *measures)
    in_order = Window.partitionBy("customer_id").orderBy("delivery")
    state = F.struct(*details, *measures)
    changes = (rows.withColumn("_before", F.lag(state).over(in_order))
               .where(F.col("_before").isNull() | ~state.eqNullSafe(F.col("_before"))).drop("_before"))
    return changes.select(
        *SUMMARY_COLUMNS, *measures[:3],
        F.try_divide("total_order_amount", "total_orders").cast("double").alias("avg_order_value"), *measures[3:],
        F.datediff("last_order_date", "first_order_date").alias("customer_lifetime_days"),
        F.col("delivery").alias("from_delivery"), F.lead("delivery").over(in_order).alias("to_delivery"))


def summary_as_of_delivery_job(spark: SparkSession, root: str) -> DataFrame:
    """Every state of the customer order summary over the landed deliveries; a broken fail rule raises."""
    use_utc(spark)

    def typed(feed: str, cast) -> DataFrame:
        rows = tables.read_table(spark, root, feed)
        return cast(rows.withColumn("delivery", delivery_of("source_file")), "delivery")
    orders = typed(tables.ORDER_FEED, retail.typed_orders)
    retail.enforce_order_rules(orders)
    return summary_history(
        retail.CUSTOMER_RULES.validated(typed(tables.CUSTOMER_FEED, retail.typed_customers)),
        retail.ADDRESS_RULES.validated(typed(tables.ADDRESS_FEED, retail.typed_addresses)),
        flatten_order_lines(orders, "delivery"))
