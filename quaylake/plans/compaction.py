"""Compaction of the clean tables, between daily appends and under a running stream.

Every delivery appends files of its own, so after months a clean table has thousands of small ones. Merging
them keeps scans fast. Readers and streams don't notice: see ``RetailTables.compact``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.operators.quality import QualityRuleViolation
from quaylake.plans.deliveries import FAILED, RetailTables
from quaylake.session import new_run_dir
from quaylake.sources import tables
from quaylake.sources.tables import read_table

TARGET_BYTES = 128 << 20
FEEDS = {"customers": tables.CUSTOMER_FEED, "orders": tables.ORDER_FEED, "addresses": tables.ADDRESS_FEED}
CLEAN = {"customers": "silver_customers_clean", "orders": "silver_orders_clean",
         "addresses": "silver_addresses_clean"}


def _by_delivery(spark: SparkSession, root: str, folder: str) -> dict[str, DataFrame]:
    """The feeds, stored by the date in their files' names, so that a delivery reads its own rows only."""
    landed = {}
    for feed, name in FEEDS.items():
        date = F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1)
        rows = (read_table(spark, root, name).withColumn("input_file_path", F.col("source_file"))
                .withColumn("_delivery", F.concat(F.lit("of "), F.coalesce(date, F.lit("")))))
        rows.write.partitionBy("_delivery").parquet(f"{folder}/{feed}")
        landed[feed] = spark.read.schema(rows.schema).parquet(f"{folder}/{feed}")
    return landed


def _load(target: RetailTables, landed: dict[str, DataFrame], delivery: str) -> None:
    """Load one delivery; raises if it breaks a fail rule."""
    target.load(delivery, {feed: rows.where(F.col("_delivery") == delivery).drop("_delivery")
                           for feed, rows in landed.items()})
    for table, row in target.state.items():
        if row["status"] == FAILED:
            raise QualityRuleViolation(table, {rule["rule"]: rule["failed"] for rule in row["rules"]
                                               if rule["action"] == "fail" and rule["failed"]})


def table_compaction_job(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Files of each clean table before and after it was compacted, and the rows a stream got meanwhile.

    The deliveries of the feeds are appended one by one, oldest first. Before the last one a stream reads
    the tables, and then they are compacted; after it the stream reads on.
    """
    folder = new_run_dir(spark, "table_compaction")
    target = RetailTables(spark, f"{folder}/lake", only=CLEAN.values())
    landed = _by_delivery(spark, root, f"{folder}/landed")
    dates = {feed: {row[0] for row in rows.select("_delivery").distinct().collect()}
             for feed, rows in landed.items()}
    deliveries = sorted(set().union(*dates.values()))

    def stream(table: str) -> None:
        def count(rows: DataFrame, batch_id: int) -> None:
            (rows.agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite")
             .parquet(f"{folder}/received/{table}/batch={batch_id}"))
        target.follow(table, f"count_{table}", count)

    def files() -> dict[str, int]:
        return {table: sum(map(len, target.file_sizes(target.parts(table)).values()))
                for table in CLEAN.values()}

    for delivery in deliveries[:-1]:
        _load(target, landed, delivery)
    for table in CLEAN.values():
        stream(table)
    before = files()
    target.compact(CLEAN.values(), target_bytes)
    after = files()
    target.remove_replaced()
    for delivery in deliveries[-1:]:
        _load(target, landed, delivery)
    found = []
    for feed, table in CLEAN.items():
        stream(table)
        rows = target.read(table).count()
        received = (spark.read.schema("n long").parquet(f"{folder}/received/{table}").agg(F.sum("n")).first()[0]
                    if rows else 0)
        found.append((table, len(dates[feed]), rows, received, before[table], after[table]))
    return spark.createDataFrame(found, "table_name string, deliveries long, table_rows long, stream_rows long, "
                                        "files_before long, files_after long")
