"""The incremental retail load on Structured Streaming.

Tables live under one root folder (on storage every executor reaches):

* bronze: delivered rows appended by an ``availableNow`` stream through Spark's
  exactly-once file sink, with lineage (source file) and the run's load time.  A
  rerun without new input adds nothing; a restart resumes from the checkpoint.
* silver clean: a stream over bronze; each micro-batch is cast, every rule is counted
  in one aggregate, the counts are stored per rule and batch, a broken fail rule
  raises *before* any row is written, and the rows passing the drop rules are written
  to the batch's own partition with dynamic partition overwrite, so a replayed batch
  replaces its own output instead of duplicating it.
* silver keyed (latest value, history): stored by ``_bucket = pmod(xxhash64(key), buckets)``.
  Each micro-batch merges its changes into the buckets they touch and writes these as
  new versions, so it reads neither the log of earlier changes nor the other buckets.
  The result is a set function of all changes, so late, replayed or reordered deliveries
  give the same table as one batch.
* silver order lines: a stream over the clean orders that flattens items, checks the
  per-line fail rule and writes to the partition of the clean batch it came from.
* gold: snapshots of the silver tables, recomputed on each refresh and published as a new version.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from quaylake.operators.orders import flatten_order_lines
from quaylake.operators.quality import QualityRuleViolation, RuleSet
from quaylake.plans import gold, retail
from quaylake.session import new_run_dir, use_utc
from quaylake.sources import tables

BATCH = "_batch"
BUCKET = "_bucket"
KEYED_TABLES = ["silver_customers", "customer_history_scd2", "silver_addresses"]
#: A row in the list of a keyed table's buckets; the last one of a bucket counts.
BUCKET_VERSION = "written_ns long, bucket int, folder string"
GOLD_TABLES = ["customer_order_summary", "gold_sales_summary"]

BRONZE_COMMENTS = {
    "bronze_customers": "Raw customer records delivered as JSON lines, with lineage",
    "bronze_orders": "Raw orders with nested items delivered as JSON lines, with lineage",
    "bronze_addresses": "Raw address records delivered as CSV, with lineage",
}


@dataclass
class Lakehouse:
    """The retail tables under ``root``; ``buckets`` fixes the keyed tables' layout."""

    spark: SparkSession
    root: str
    buckets: int = 16
    database: str = field(default="")

    def __post_init__(self):
        use_utc(self.spark)
        self.root = self.root.rstrip("/")
        if not self.database:
            self.database = "quaylake_" + uuid.uuid5(uuid.NAMESPACE_URL, self.root).hex[:12]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} "
                       f"LOCATION '{self.root}/_catalog'")

    # --- locations ---------------------------------------------------------------

    def path(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"

    def metrics_path(self, table: str) -> str:
        return f"{self.root}/quality/{table}"

    def exists(self, table: str) -> bool:
        try:
            self.spark.read.parquet(self.path(table)).schema
            return True
        except Exception:
            return False

    def read(self, table: str) -> DataFrame:
        """Snapshot of a table, without its internal layout columns."""
        if table in GOLD_TABLES:
            return tables.read_published(self.spark, self.path(table))
        if table in KEYED_TABLES:
            return self.spark.read.parquet(*self._bucket_folders(table).values())
        df = self.spark.read.parquet(self.path(table))
        return df.drop(*[c for c in (BATCH, BUCKET) if c in df.columns])

    def _bucket_folders(self, table: str) -> dict[int, str]:
        """The current folder of each bucket of a keyed table."""
        if not self.exists(table):
            return {}
        return dict(map(tuple, self.spark.read.schema(BUCKET_VERSION).parquet(self.path(table))
                        .groupBy("bucket").agg(F.max_by("folder", "written_ns")).collect()))

    def read_metrics(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.metrics_path(table))

    def _stream(self, table: str, schema) -> DataFrame:
        return self.spark.readStream.schema(schema).parquet(self.path(table))

    def _register(self, table: str, comment: str, quality: str, location: str = "") -> None:
        """Register a stored table in the session catalog with its comment and layer."""
        name = f"{self.database}.{table}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet "
                       f"LOCATION '{location or self.path(table)}' "
                       f"COMMENT '{comment}' TBLPROPERTIES ('quality' = '{quality}')")

    def _run(self, writer, query: str) -> None:
        """Run one ``availableNow`` query to completion from its checkpoint.

        A fail rule raised inside a micro-batch reaches the caller as a
        ``QualityRuleViolation`` naming the table; the batch is not committed, so the
        next run fails again until the input is fixed.
        """
        q = writer.option("checkpointLocation", self.checkpoint(query)) \
            .trigger(availableNow=True).start()
        try:
            q.awaitTermination()
        except StreamingQueryException as e:
            found = re.search(r"quality check failed for (\w+): ([^\n]*)", str(e))
            if found:
                counts = {rule: int(n) for rule, n in re.findall(r"(\w+): (\d+) rows",
                                                                   found.group(2))}
                raise QualityRuleViolation(found.group(1), counts) from e
            raise

    # --- bronze ------------------------------------------------------------------

    def load_bronze(self, table: str, source: DataFrame, time_column: str = "ingestion_timestamp",
                    load_time: dt.datetime | None = None) -> None:
        """Append new rows of a streaming ``source`` (with ``source_file``) to bronze."""
        load_time = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = source.select("*", F.col("source_file").alias("input_file_path"),
                             F.lit(load_time).cast("timestamp").alias(time_column))
        self._run(rows.writeStream.format("parquet").option("path", self.path(table)),
                  table)
        self._register(table, BRONZE_COMMENTS.get(table, table), "bronze")

    def load_bronze_files(self, table: str, lines: DataFrame,
                          read: Callable[[list[str]], DataFrame], time_column: str,
                          load_time: dt.datetime) -> None:
        """Append the rows that ``read`` finds in the new files of a text stream (with file_path).

        For formats whose lines can't be read without the rest of their file, like CSV with a
        header. A replayed batch replaces its own rows.
        """
        def process(batch: DataFrame, batch_id: int) -> None:
            paths = sorted(unquote(r[0]) for r in batch.select("file_path").distinct().collect())
            if paths:
                (read(paths).select("*", F.col("source_file").alias("input_file_path"),
                                    F.lit(load_time).cast("timestamp").alias(time_column),
                                    F.lit(batch_id).alias(BATCH))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy(BATCH).parquet(self.path(table)))

        self._run(lines.writeStream.foreachBatch(process), table)
        if self.exists(table):
            self._register(table, BRONZE_COMMENTS.get(table, table), "bronze")

    # --- silver clean ---------------------------------------------------------------

    def _judge(self, rules: RuleSet, rows: DataFrame, target: str, batch_id: int) -> None:
        """Store the rule counts of a batch, and raise if it breaks a fail rule.

        The batch is read again to be written. Its Parquet files are much smaller than its rows would be
        in a cache, where one task would have to take in all that a split of a file unpacks to.
        """
        metrics = rules.metrics(rows)
        counted = metrics.collect()
        (self.spark.createDataFrame(counted, metrics.schema)
         .withColumn("batch_id", F.lit(batch_id))
         .withColumn("run_time", F.current_timestamp())
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.metrics_path(target)))
        rules.raise_on_failures(counted)

    def refresh_clean(self, source: str, target: str, rules: RuleSet,
                      typed: Callable[[DataFrame], DataFrame], key: str) -> None:
        """Validate new upstream rows into ``target``; fail before writing on a fail rule."""
        buckets = self.buckets

        def process(batch: DataFrame, batch_id: int) -> None:
            rows = typed(batch)
            self._judge(rules, rows, target, batch_id)
            out = (rules.keep_valid(rows)
                   .withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)))
                   .withColumn(BATCH, F.lit(batch_id)))
            (out.write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy(BUCKET, BATCH).parquet(self.path(target)))

        stream = self._stream(source, self.spark.read.parquet(self.path(source)).schema)
        self._run(stream.writeStream.foreachBatch(process), target)

    # --- silver keyed -----------------------------------------------------------------

    def refresh_keyed(self, log: str, target: str,
                      build: Callable[[DataFrame], DataFrame], key: str) -> None:
        """Merge new rows of the change ``log`` into the buckets of ``target`` that they touch."""
        buckets = self.buckets
        schema = self.spark.read.parquet(self.path(log)).schema
        columns = [name for name in schema.names if name not in (BATCH, BUCKET)]

        def process(batch: DataFrame, batch_id: int) -> None:
            touched = [r[0] for r in batch.select(BUCKET).distinct().collect()]
            if not touched:
                return
            folders = self._bucket_folders(target)
            before = [folders[bucket] for bucket in touched if bucket in folders]
            rows = batch.select(*columns)
            if before:
                rows = self.spark.read.parquet(*before).select(*columns).unionByName(rows)
            out = build(rows).withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)))
            version = f"{self.path(target)}.versions/{uuid.uuid4().hex}"
            # One row per key (or version) after the build, so grouping the rows by bucket
            # is even and gives each rewritten bucket one file instead of one per task.
            out.repartition(BUCKET).write.partitionBy(BUCKET).parquet(version)
            written = {r[0]: f"{version}/{BUCKET}={r[0]}" for r in
                       self.spark.read.schema(out.schema).parquet(version).select(BUCKET).distinct().collect()}
            if not written:  # no change has a sequence; an empty part keeps the columns
                written = {-1: f"{version}/empty"}
                out.drop(BUCKET).limit(0).write.parquet(written[-1])
            (self.spark.createDataFrame([(time.time_ns(), *part) for part in written.items()], BUCKET_VERSION)
             .coalesce(1).write.mode("append").parquet(self.path(target)))

        self._run(self._stream(log, schema).writeStream.foreachBatch(process), target)

    # --- silver order lines -----------------------------------------------------------

    def refresh_order_lines(self, source: str = "silver_orders_clean",
                            target: str = "silver_orders") -> None:
        rules = retail.ORDER_LINE_RULES

        def process(batch: DataFrame, batch_id: int) -> None:
            lines = flatten_order_lines(batch, BATCH)
            self._judge(rules, lines, target, batch_id)
            (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH).parquet(self.path(target)))

        stream = self._stream(source, self.spark.read.parquet(self.path(source)).schema)
        self._run(stream.writeStream.foreachBatch(process), target)

    # --- the retail flow ------------------------------------------------------------------

    def refresh_customers(self, keyed: tuple[str, ...] = ("silver_customers",
                                                          "customer_history_scd2")) -> None:
        """Clean customers, then the keyed customer tables named in ``keyed``."""
        self.refresh_clean("bronze_customers", "silver_customers_clean", retail.CUSTOMER_RULES,
                           retail.typed_customers, "customer_id")
        builds = {"silver_customers": retail.latest_customers,
                  "customer_history_scd2": retail.customer_history}
        for table in keyed:
            self.refresh_keyed("silver_customers_clean", table, builds[table], "customer_id")

    def refresh_addresses(self, keyed: bool = True) -> None:
        self.refresh_clean("bronze_addresses", "silver_addresses_clean", retail.ADDRESS_RULES,
                           retail.typed_addresses, "customer_id")
        if keyed:
            self.refresh_keyed("silver_addresses_clean", "silver_addresses",
                               retail.address_history, "customer_id")

    def refresh_orders(self, lines: bool = True) -> None:
        self.refresh_clean("bronze_orders", "silver_orders_clean", retail.ORDER_RULES,
                           retail.typed_orders, "order_id")
        if lines:
            self.refresh_order_lines()

    def refresh_gold(self) -> None:
        """Replace the two gold tables from snapshots of the silver tables."""
        customers = self.read("silver_customers")
        current = retail.current_addresses(self.read("silver_addresses"))
        lines = self.read("silver_orders")
        self._publish("customer_order_summary", "Per-customer order summary",
                      gold.customer_order_summary(customers, current, lines))
        self._publish("gold_sales_summary", "Daily sales summary", gold.daily_sales(lines))

    def _publish(self, table: str, comment: str, rows: DataFrame) -> None:
        """Replace a gold table, and point its catalog entry to the new version."""
        tables.publish_checked(rows, self.path(table), lambda: None)
        version = tables.published_version(self.spark, self.path(table))
        self._register(table, comment, "gold", version)
        self.spark.sql(f"ALTER TABLE {self.database}.{table} SET LOCATION '{version}'")
        self.spark.catalog.refreshTable(f"{self.database}.{table}")


# --- the feeds as streams ---------------------------------------------------------------------

def feed_stream(spark: SparkSession, root: str, feed_table: str) -> DataFrame:
    """A delivered feed table read as a stream: new files of the dataset are new rows."""
    return tables.stream_table(spark, root, feed_table)


def load_feeds(lake: Lakehouse, root: str) -> None:
    """Append new rows of the three feed tables under ``root`` to bronze."""
    spark = lake.spark
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    lake.load_bronze("bronze_customers", feed_stream(spark, root, tables.CUSTOMER_FEED),
                     load_time=now)
    lake.load_bronze("bronze_orders", feed_stream(spark, root, tables.ORDER_FEED),
                     load_time=now)
    lake.load_bronze("bronze_addresses", feed_stream(spark, root, tables.ADDRESS_FEED),
                     "ingestion_date", load_time=now)


# --- jobs: run the load up to one table over a folder of delivered tables -------------------

def _fresh(spark: SparkSession, job: str) -> Lakehouse:
    return Lakehouse(spark, new_run_dir(spark, job), buckets=8)


BRONZE_CUSTOMER_COLUMNS = ["customer_id", "customer_name", "date_of_birth", "telephone",
                           "email", "created_date", "source_file", "input_file_path",
                           "ingestion_timestamp"]
BRONZE_ORDER_COLUMNS = ["order_id", "customer_id", "order_timestamp", "payment_method", "items",
                        "order_status", "source_file", "input_file_path", "ingestion_timestamp"]
BRONZE_ADDRESS_COLUMNS = ["customer_id", "address_line_1", "city", "state", "postcode",
                          "created_date", "source_file", "input_file_path", "ingestion_date"]


def bronze_customers_job(spark: SparkSession, root: str) -> DataFrame:
    lake = _fresh(spark, "bronze_customers")
    lake.load_bronze("bronze_customers", feed_stream(spark, root, tables.CUSTOMER_FEED))
    return lake.read("bronze_customers").select(*BRONZE_CUSTOMER_COLUMNS)


def bronze_orders_job(spark: SparkSession, root: str) -> DataFrame:
    lake = _fresh(spark, "bronze_orders")
    lake.load_bronze("bronze_orders", feed_stream(spark, root, tables.ORDER_FEED))
    return lake.read("bronze_orders").select(*BRONZE_ORDER_COLUMNS)


def bronze_addresses_job(spark: SparkSession, root: str) -> DataFrame:
    lake = _fresh(spark, "bronze_addresses")
    lake.load_bronze("bronze_addresses", feed_stream(spark, root, tables.ADDRESS_FEED),
                     "ingestion_date")
    return lake.read("bronze_addresses").select(*BRONZE_ADDRESS_COLUMNS)


def _customers(spark: SparkSession, root: str, job: str, keyed: tuple[str, ...]) -> Lakehouse:
    lake = _fresh(spark, job)
    lake.load_bronze("bronze_customers", feed_stream(spark, root, tables.CUSTOMER_FEED))
    lake.refresh_customers(keyed)
    return lake


def _addresses(spark: SparkSession, root: str, job: str, keyed: bool) -> Lakehouse:
    lake = _fresh(spark, job)
    lake.load_bronze("bronze_addresses", feed_stream(spark, root, tables.ADDRESS_FEED),
                     "ingestion_date")
    lake.refresh_addresses(keyed)
    return lake


def _orders(spark: SparkSession, root: str, job: str, lines: bool) -> Lakehouse:
    lake = _fresh(spark, job)
    lake.load_bronze("bronze_orders", feed_stream(spark, root, tables.ORDER_FEED))
    lake.refresh_orders(lines)
    return lake


def silver_customers_clean_job(spark: SparkSession, root: str) -> DataFrame:
    lake = _customers(spark, root, "silver_customers_clean", ())
    return lake.read("silver_customers_clean").select(*retail.CUSTOMER_COLUMNS)


def silver_customers_job(spark: SparkSession, root: str) -> DataFrame:
    lake = _customers(spark, root, "silver_customers", ("silver_customers",))
    return lake.read("silver_customers").select(*retail.CUSTOMER_COLUMNS)


def silver_addresses_clean_job(spark: SparkSession, root: str) -> DataFrame:
    lake = _addresses(spark, root, "silver_addresses_clean", False)
    return lake.read("silver_addresses_clean").select(*retail.ADDRESS_COLUMNS)


def silver_addresses_job(spark: SparkSession, root: str) -> DataFrame:
    lake = _addresses(spark, root, "silver_addresses", True)
    return lake.read("silver_addresses").select(*retail.ADDRESS_COLUMNS, "__START_AT",
                                                "__END_AT")


def silver_orders_clean_job(spark: SparkSession, root: str) -> DataFrame:
    lake = _orders(spark, root, "silver_orders_clean", False)
    return lake.read("silver_orders_clean").select(*retail.ORDER_COLUMNS)


def silver_orders_job(spark: SparkSession, root: str) -> DataFrame:
    lake = _orders(spark, root, "silver_orders", True)
    return lake.read("silver_orders").select(*retail.orders.LINE_COLUMNS)


# --- reference SQL (DuckDB) for the tests --------------------------------------------------

SILVER_CUSTOMERS_CLEAN_SQL = retail.SILVER_CTES_SQL + """
SELECT customer_id, customer_name, date_of_birth, email, telephone, created_date
FROM clean_customers
"""

SILVER_CUSTOMERS_SQL = retail.SILVER_CTES_SQL + "SELECT * FROM silver_customers"

SILVER_ADDRESSES_CLEAN_SQL = retail.SILVER_CTES_SQL + """
SELECT customer_id, address_line_1, city, state, postcode, created_date FROM clean_addresses
"""

SILVER_ADDRESSES_SQL = retail.SILVER_CTES_SQL + "SELECT * FROM silver_addresses"

SILVER_ORDERS_CLEAN_SQL = retail.SILVER_CTES_SQL + """
SELECT order_id, customer_id, order_timestamp, order_status, payment_method, items
FROM clean_orders
"""

SILVER_ORDERS_SQL = retail.SILVER_CTES_SQL + "SELECT * FROM lines"
