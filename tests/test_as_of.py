"""The stored states give the summary of every delivery, as computed from the rows up to it."""

from pyspark.sql import functions as F

from quaylake.plans import as_of, gold, retail
from quaylake.sources.tables import read_table
from tests.test_deliveries import _content


def _summary(spark, root, delivery):
    """The customer order summary over the rows delivered up to one date."""
    until = as_of.delivery_of("source_file") <= F.lit(delivery)
    customers, addresses, orders = (read_table(spark, root, f"{feed}_feed").where(until)
                                    for feed in ("customer", "address", "order"))
    return gold.customer_order_summary(
        retail.latest_customers(retail.CUSTOMER_RULES.keep_valid(retail.typed_customers(customers))),
        retail.current_addresses(retail.address_history(
            retail.ADDRESS_RULES.keep_valid(retail.typed_addresses(addresses)))),
        retail.order_lines(retail.typed_orders(orders)))


def test_states_equal_the_summary_of_every_delivery(spark, sf001):
    states = as_of.summary_as_of_delivery_job(spark, sf001).persist()
    feeds = [read_table(spark, sf001, f"{feed}_feed").select(as_of.delivery_of("source_file"))
             for feed in ("customer", "address", "order")]
    deliveries = sorted(row[0] for row in feeds[0].union(feeds[1]).union(feeds[2]).distinct().collect())
    assert len(deliveries) > 3
    for delivery in deliveries:
        expected = _summary(spark, sf001, delivery)
        found = states.where((F.col("from_delivery") <= F.lit(delivery))
                             & (F.col("to_delivery").isNull() | (F.col("to_delivery") > F.lit(delivery))))
        assert _content(found.select(*expected.columns)) == _content(expected)
    # No state is repeated by the next one of its customer, and none is missing in between.
    held = {}
    for row in states.orderBy("customer_id", "from_delivery").collect():
        held.setdefault(row.customer_id, []).append(tuple(row)[1:])
    for rows in held.values():
        assert rows[-1][-1] is None
        assert all(one[:-2] != two[:-2] and one[-1] == two[-2] for one, two in zip(rows, rows[1:]))
    states.unpersist()


def test_the_date_of_a_file_name(spark):
    names = spark.createDataFrame([("a/2024-01-01/orders_2024-02-03_000.json",), ("orders.json",),
                                   ("2024-01-01/orders.json",), ("orders_2024-02-31.json",)], "name string")
    found = [str(row[0]) for row in names.select(as_of.delivery_of("name")).collect()]
    assert found == ["2024-02-03", "None", "None", "None"]
