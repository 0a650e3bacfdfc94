"""Order reshaping: flatten nested items, keep the latest copy of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake.functions.columns import iso_timestamp

ORDER_HEADER = ["order_id", "customer_id", "order_timestamp", "order_status", "payment_method"]
ITEM_FIELDS = [("item_id", "item_id"), ("name", "item_name"), ("price", "item_price"),
               ("quantity", "item_quantity"), ("category", "item_category")]
LINE_COLUMNS = ORDER_HEADER + [alias for _, alias in ITEM_FIELDS]


def flatten_order_lines(orders: DataFrame, *extra: str) -> DataFrame:
    """One row per element of ``items``; a null or empty array gives no row.

    The order header columns are repeated on every line, the five item fields are
    lifted to ``item_*`` columns and the nested ``details`` is left out.  Each field is
    taken as its own array (``items.price``, ...) and the lines are generated by a
    ``posexplode`` of the item ids, so a query that uses only some item fields has the
    others pruned from the Parquet scan (exploding the whole struct would read every
    nested field, names and details included).  The generator runs inside the scan's
    stage: no shuffle.
    """
    arrays = orders.select(*ORDER_HEADER, *extra,
                           *[F.col(f"items.{field}").alias(f"_items_{field}")
                             for field, _ in ITEM_FIELDS])
    first, first_alias = ITEM_FIELDS[0]
    lines = arrays.select("*", F.posexplode(f"_items_{first}").alias("_pos", first_alias))
    return lines.select(*ORDER_HEADER, first_alias,
                        *[F.get(f"_items_{field}", F.col("_pos")).alias(alias)
                          for field, alias in ITEM_FIELDS[1:]],
                        *extra)


def latest_order_copies(order_feed: DataFrame, with_items: bool = True) -> DataFrame:
    """One row per order_id: its latest delivered copy, and how many copies there were.

    Delivery order is ``source_file`` compared as text (file names carry the delivery
    date).  The winning row is the greatest (source_file, order_status, payment_method,
    order_timestamp text), null lowest, found with a grouped ``max`` over a struct, so
    the work is a partial aggregation and one shuffle on order_id.  Without items, the scan
    reads none of the nested fields.
    """
    items = ["items"] if with_items else []
    winner = F.struct("source_file", "order_status", "payment_method", "order_timestamp",
                      "customer_id", *items)
    return (order_feed.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.max(winner).alias("_w"), F.count(F.lit(1)).alias("copies"))
            .select("order_id", F.col("_w.customer_id").alias("customer_id"),
                    iso_timestamp("_w.order_timestamp").alias("order_timestamp"),
                    F.col("_w.order_status").alias("order_status"),
                    F.col("_w.payment_method").alias("payment_method"),
                    *[F.col(f"_w.{c}").alias(c) for c in items],
                    F.col("_w.source_file").alias("source_file"), "copies"))
