import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from quaylake.operators.quality import QualityRuleViolation
from quaylake.streaming import pipeline
from tests.oracle import assert_same

CASES = [
    (pipeline.silver_customers_clean_job, pipeline.SILVER_CUSTOMERS_CLEAN_SQL, "customers"),
    (pipeline.silver_customers_job, pipeline.SILVER_CUSTOMERS_SQL, "customers"),
    (pipeline.silver_addresses_clean_job, pipeline.SILVER_ADDRESSES_CLEAN_SQL, "addresses"),
    (pipeline.silver_addresses_job, pipeline.SILVER_ADDRESSES_SQL, "addresses"),
    (pipeline.silver_orders_clean_job, pipeline.SILVER_ORDERS_CLEAN_SQL, "orders"),
    (pipeline.silver_orders_job, pipeline.SILVER_ORDERS_SQL, "orders"),
]


@pytest.mark.parametrize("job,sql,feed", CASES, ids=[c[0].__name__ for c in CASES])
def test_silver_tables_match_reference_sql(spark, sf001, job, sql, feed):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


def test_fail_rule_stops_the_update_on_odd_rows(spark, odd):
    # The odd customer feed holds rows without a customer id.
    with pytest.raises(QualityRuleViolation):
        pipeline.silver_customers_clean_job(spark, odd)


def test_bronze_keeps_every_row_with_lineage(spark, sf001):
    got = pipeline.bronze_orders_job(spark, sf001)
    feed = spark.read.parquet(f"{sf001}/order_feed.parquet")
    assert got.count() == feed.count()
    assert got.where("input_file_path <> source_file OR ingestion_timestamp IS NULL").count() == 0
    assert got.select("ingestion_timestamp").distinct().count() == 1


def _deliver(spark, src_root, dst_root, name, files):
    """Append the feed rows of ``files`` to a feed dataset as one new delivery file."""
    (spark.read.parquet(f"{src_root}/{name}.parquet").where(F.col("source_file").isin(files))
     .coalesce(1).write.mode("append").parquet(f"{dst_root}/{name}.parquet"))


def test_two_deliveries_and_a_rerun_equal_one_batch(spark, sf001, tmp_path):
    from quaylake.plans.retail import RetailFeeds
    from quaylake.sources import tables
    feeds_dir = str(tmp_path / "feeds")
    customer_files = sorted(r[0] for r in spark.read.parquet(
        f"{sf001}/customer_feed.parquet").select("source_file").distinct().collect())
    address_files = sorted(r[0] for r in spark.read.parquet(
        f"{sf001}/address_feed.parquet").select("source_file").distinct().collect())
    # Later deliveries first: created dates then arrive out of order.
    _deliver(spark, sf001, feeds_dir, "customer_feed", customer_files[4:])
    _deliver(spark, sf001, feeds_dir, "address_feed", address_files[4:])
    lake = pipeline.Lakehouse(spark, str(tmp_path / "lake"), buckets=4)

    def run():
        lake.load_bronze("bronze_customers",
                         pipeline.feed_stream(spark, feeds_dir, tables.CUSTOMER_FEED))
        lake.load_bronze("bronze_addresses",
                         pipeline.feed_stream(spark, feeds_dir, tables.ADDRESS_FEED),
                         "ingestion_date")
        lake.refresh_customers()
        lake.refresh_addresses()

    run()
    _deliver(spark, sf001, feeds_dir, "customer_feed", customer_files[:4])
    _deliver(spark, sf001, feeds_dir, "address_feed", address_files[:4])
    run()
    run()
    batch = RetailFeeds(spark, sf001)
    for table, want in [("silver_customers", batch.silver_customers()),
                        ("silver_addresses", batch.address_history()),
                        ("customer_history_scd2", batch.customer_history())]:
        got = lake.read(table).select(*want.columns)
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    bronze = lake.read("bronze_customers")
    assert bronze.count() == spark.read.parquet(f"{sf001}/customer_feed.parquet").count()
    assert bronze.select("ingestion_timestamp").distinct().count() == 2
    metrics = lake.read_metrics("silver_customers_clean")
    assert metrics.select("batch_id").distinct().count() == 2


def test_fail_rule_leaves_the_table_untouched(spark, tmp_path):
    from quaylake.sources import tables
    # Made-up customer deliveries; the second holds a row without a customer id.
    cols = "customer_id long, customer_name string, date_of_birth string, telephone string, " \
           "email string, created_date string, source_file string"
    good = [(1, "Ann", "1990-01-01", "+1 5550000001", "a@x", "2024-07-01", "d1.json"),
            (2, None, "1990-01-01", "+1 5550000002", "b@x", "2024-07-01", "d1.json")]
    bad = [(None, "Bob", "1990-01-01", "555", None, "2024-07-02", "d2.json"),
           (3, "Cy", "1990-01-01", "+1 5550000003", "c@x", "2024-07-02", "d2.json")]
    feeds = str(tmp_path / "feeds")
    spark.createDataFrame(good, cols).coalesce(1).write.parquet(f"{feeds}/customer_feed.parquet")
    lake = pipeline.Lakehouse(spark, str(tmp_path / "lake"), buckets=4)

    def run():
        lake.load_bronze("bronze_customers",
                         pipeline.feed_stream(spark, feeds, tables.CUSTOMER_FEED))
        lake.refresh_customers()

    run()
    before = sorted(tuple(r) for r in lake.read("silver_customers_clean").collect())
    assert [r[0] for r in before] == [1]
    spark.createDataFrame(bad, cols).coalesce(1).write.mode("append") \
        .parquet(f"{feeds}/customer_feed.parquet")
    with pytest.raises(QualityRuleViolation) as failure:
        run()
    assert failure.value.counts == {"valid_cust_id": 1}
    assert sorted(tuple(r) for r in lake.read("silver_customers_clean").collect()) == before
    assert [r[0] for r in lake.read("silver_customers").collect()] == [1]
    metrics = {(r["rule"], r["batch_id"]): r["failed_records"]
               for r in lake.read_metrics("silver_customers_clean").collect()}
    assert metrics[("valid_cust_id", 1)] == 1 and metrics[("valid_cust_name", 0)] == 1
    with pytest.raises(QualityRuleViolation):
        run()


def test_bronze_table_carries_comment_and_layer(spark, sf001, tmp_path):
    from quaylake.sources import tables
    lake = pipeline.Lakehouse(spark, str(tmp_path / "lake"), buckets=4)
    lake.load_bronze("bronze_addresses", pipeline.feed_stream(spark, sf001, tables.ADDRESS_FEED),
                     "ingestion_date")
    lake.load_bronze("bronze_addresses", pipeline.feed_stream(spark, sf001, tables.ADDRESS_FEED),
                     "ingestion_date")
    props = {r["key"]: r["value"] for r in
             spark.sql(f"SHOW TBLPROPERTIES {lake.database}.bronze_addresses").collect()}
    assert props.get("quality") == "bronze"
    described = {r["col_name"]: r["data_type"] for r in
                 spark.sql(f"DESCRIBE TABLE EXTENDED {lake.database}.bronze_addresses").collect()}
    assert "with lineage" in described.get("Comment", "")
    assert spark.table(f"{lake.database}.bronze_addresses").count() == \
        spark.read.parquet(f"{sf001}/address_feed.parquet").count()


@pytest.mark.parametrize("job", [pipeline.silver_orders_clean_job, pipeline.silver_orders_job])
def test_batches_are_not_unpacked_into_a_cache(spark, sf001, monkeypatch, job):
    cached = []
    monkeypatch.setattr(DataFrame, "persist", lambda rows, *level: cached.append(rows) or rows)
    assert job(spark, sf001).count() > 0 and not cached
