import pytest

from quaylake.streaming import orders
from tests.oracle import assert_same

CASES = [
    (orders.streaming_hourly_sales_job, orders.STREAMING_HOURLY_SALES_SQL),
    (orders.streaming_dedup_orders_job, orders.STREAMING_DEDUP_ORDERS_SQL),
    (orders.streaming_late_orders_job, orders.STREAMING_LATE_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf001", "odd"])
def test_streaming_orders_match_reference_sql(spark, request, sf, job, sql):
    root = request.getfixturevalue(sf)
    assert assert_same(job(spark, root), root, sql) > 0


def test_file_at_a_time_equals_one_batch(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    feed = spark.read.parquet(f"{sf001}/order_feed.parquet")
    files = sorted(r[0] for r in feed.select("source_file").distinct().collect())
    dataset = str(tmp_path / "deliveries")
    import os
    import time
    for i, name in enumerate(files):
        feed.where(F.col("source_file") == name).coalesce(1).write.mode("append").parquet(dataset)
        time.sleep(0.02)
    stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(dataset)
    late_t = str(tmp_path / "late")
    orders.late_rows(stream, late_t, str(tmp_path / "state"), str(tmp_path / "ck1"))
    got = spark.read.parquet(late_t).drop("_batch")
    assert spark.read.parquet(late_t).select("_batch").distinct().count() >= 1
    stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(dataset)
    dedup_t = str(tmp_path / "dedup")
    orders.first_arrivals(stream, dedup_t, str(tmp_path / "ck2"))
    assert os.path.isdir(dedup_t)
    assert_same(got, sf001, orders.STREAMING_LATE_ORDERS_SQL)
    assert_same(spark.read.parquet(dedup_t).drop("_batch"), sf001,
                orders.STREAMING_DEDUP_ORDERS_SQL)


def test_a_restart_and_a_repeated_batch_pass_no_order_twice(spark, tmp_path):
    # Made-up deliveries: order 1 comes three times, order 3 twice in one delivery.
    schema = ("order_id long, customer_id long, order_status string, payment_method string, "
              "order_timestamp string, source_file string")
    deliveries = [[(1, 10, "new", None, None, "d1"), (2, 10, "new", None, None, "d1")],
                  [(1, 99, "zzz", "card", None, "d2"), (3, 11, None, None, None, "d2"), (3, 12, "a", None, None, "d2"),
                   (None, 1, None, None, None, "d2")],
                  [(4, 12, None, None, None, "d3"), (1, 98, None, None, None, "d3"), (4, 13, "a", None, None, "d30")]]
    feed, target, checkpoint = (str(tmp_path / name) for name in ("feed", "table", "checkpoint"))
    expected = [(1, 10), (2, 10), (3, 12), (4, 12)]

    def run():
        orders.first_arrivals(spark.readStream.schema(schema).parquet(feed), target, checkpoint)
        return sorted((r.order_id, r.customer_id) for r in
                      orders.read_result(spark, target, orders.FIRST_ARRIVAL_SCHEMA).collect())

    for number, rows in enumerate(deliveries):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(feed)
        assert run() == expected[:(2, 3, 4)[number]]
    # As if the last run had stopped after writing its rows, but before it ended its batch.
    for name in ("2", ".2.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink()
    assert run() == expected and run() == expected


def test_part_files_in_any_order_give_the_same_rows(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    feed = spark.read.parquet(f"{sf001}/order_feed.parquet")
    middle = sorted(r[0] for r in feed.select("source_file").distinct().collect())[5]
    dataset = str(tmp_path / "order_feed.parquet")
    for part in (F.col("source_file") > middle, F.col("source_file") <= middle):
        feed.where(part).coalesce(1).write.mode("append").parquet(dataset)
    for job, sql in CASES[1:]:
        assert assert_same(job(spark, str(tmp_path)), sf001, sql) > 0
