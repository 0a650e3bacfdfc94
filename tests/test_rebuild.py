import pytest

from quaylake.operators.quality import QualityRuleViolation
from quaylake.plans import rebuild
from quaylake.sources import inbox
from quaylake.sources.tables import read_published

FEED = ", ".join(f"{name} {kind}" for name, kind in inbox.ORDER_JSON_FIELDS) + ", source_file string"
LANDED = "landing/operational_data/orders/"


def _item(item_id, price):
    return {"category": "c", "details": None, "item_id": item_id, "name": "n", "price": price,
            "quantity": 1}


def _line(name, number, text):
    return f"source_files/orders/{name}", number, text


def test_a_file_sent_again_replaces_its_rows(spark, tmp_path):
    # Made-up orders; orders_1.json is sent again with another price and one broken line.
    feed = spark.createDataFrame([
        (1, 7, "2024-08-01 10:00:00", "Paypal", "pending", [_item(5, 10)], LANDED + "orders_1.json"),
        (2, 7, "2024-08-01 11:00:00", "Paypal", "pending", [_item(6, 20)], LANDED + "orders_2.json"),
    ], FEED)
    lines = spark.createDataFrame([
        _line("orders_1.json", 1, '{"order_id": 1, "customer_id": 7, "items": '
                                  '[{"item_id": 5, "price": 11, "quantity": 1}]}'),
        _line("orders_1.json", 2, '{"order_id": 3, "cust'),
    ], "file_key string, line_no int, line string")
    target = str(tmp_path / "lines")
    rebuild.rebuild_order_lines(feed, lines, target)
    expected = {(1, 5, 11, LANDED + "orders_1.json"), (2, 6, 20, LANDED + "orders_2.json")}

    def stored():
        return {(r.order_id, r.item_id, r.item_price, r.source_file)
                for r in read_published(spark, target).collect()}
    assert stored() == expected
    assert [r.line_no for r in read_published(spark, f"{target}.unparsable").collect()] == [2]
    rebuild.rebuild_order_lines(rebuild.replace_files(feed, lines), lines, target)
    assert stored() == expected

    keyless = spark.createDataFrame([_line("orders_2.json", 1, '{"order_id": 2}')], lines.schema)
    with pytest.raises(QualityRuleViolation):
        rebuild.rebuild_order_lines(feed, keyless, target)
    assert stored() == expected


def test_the_feed_is_not_shuffled_to_leave_out_files(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = rebuild.replace_files(spark.createDataFrame([], FEED), spark.createDataFrame(
            [_line("orders_1.json", 1, "{}")], "file_key string, line_no int, line string"))
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
