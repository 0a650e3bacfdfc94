"""Streaming operators over the order feed.

* ``hourly_sales``: a stateful windowed aggregation by UTC clock hour.  No watermark
  drops anything, so every late row still lands in its hour; the state holds one row
  per hour, and each trigger replaces the stored result with the complete table.
* ``first_arrivals``: each order passes once, at its first-arriving delivery.  Within
  a micro-batch the earliest delivery file wins (delivery order is the file name).
  The ids seen so far are in Spark's state store, so a batch reads its own rows only,
  and a replayed batch gives the same rows and replaces its own partition.
* ``late_rows``: rows more than two days behind the greatest event time of all
  earlier delivery files.  The greatest event time seen so far is kept per batch in a
  small state table; within a batch, files are ordered by name and a running maximum
  over the per-file maxima (one row per file) gives each file's watermark.

A micro-batch must hold whole deliveries, none older than those of the batches before.  How
many deliveries it holds, and over how many part files they are spread, doesn't matter.  The
jobs below therefore read all files that are there in one batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.functions.columns import iso_timestamp, order_units, order_value
from quaylake.session import new_run_dir, use_utc
from quaylake.sources import tables

BATCH = "_batch"


def _write_partition(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


FIRST_ARRIVAL_SCHEMA = ("order_id bigint, customer_id bigint, order_status string, "
                        "payment_method string, source_file string, _batch int")
LATE_ROW_SCHEMA = ("order_id bigint, order_timestamp timestamp, source_file string, "
                   "watermark timestamp, lag_seconds bigint, _batch int")


LATEST_TIME_SCHEMA = "max_ts timestamp, _batch int"


def read_result(spark: SparkSession, path: str, schema: str,
                keep_batch: bool = False) -> DataFrame:
    """Read a batch-partitioned result with its declared schema; empty if nothing was written.

    A micro-batch that yields no row writes no file, so the schema cannot be inferred.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        df = spark.createDataFrame([], schema)
    return df if keep_batch else df.drop(BATCH)


def hourly_sales(orders: DataFrame, target: str, checkpoint: str) -> None:
    """Rows, units and revenue per UTC clock hour of order time, maintained as a stream."""
    ts = iso_timestamp("order_timestamp")
    hourly = (orders.select(ts.alias("ts"), order_units("items").alias("units"),
                            order_value("items").alias("revenue"))
              .where(F.col("ts").isNotNull())
              .groupBy(F.window("ts", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("units").alias("units"),
                   F.sum("revenue").alias("revenue"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "rows", "units", "revenue"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    _run(hourly.writeStream.outputMode("complete").foreachBatch(store), checkpoint)


def _earlier_is_greater(text: str) -> Column:
    """A value that is greatest for the smallest text; a missing text counts as the smallest."""
    digits = F.translate(F.hex(F.encode(text, "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210")
    return F.coalesce(F.concat(digits, F.lit("G")), F.lit("H"))  # a text comes before its continuations


#: Keeps state on local disk, with its changes in the checkpoint, so it may outgrow the memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def first_arrivals(orders: DataFrame, target: str, checkpoint: str) -> None:
    """Pass each order_id once, from its first-arriving delivery file."""
    orders.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # The time is that of the micro-batch. An id seen in two of them has two times.
    rows = orders.where(F.col("order_id").isNotNull()).withColumn("_seen", F.current_timestamp())
    first = (rows.groupBy("order_id").agg(
        F.max(F.struct(_earlier_is_greater("source_file").alias("_file"), "order_status", "payment_method",
                       "order_timestamp", "customer_id", "source_file")).alias("kept"),
        F.min("_seen").alias("_first"), F.max("_seen").alias("_last"))
        .where(F.col("_first") == F.col("_last"))
        .select("order_id", "kept.customer_id", "kept.order_status", "kept.payment_method", "kept.source_file"))

    def store(batch: DataFrame, batch_id: int) -> None:
        _write_partition(batch.withColumn(BATCH, F.lit(batch_id)), target)

    _run(first.writeStream.outputMode("update").foreachBatch(store), checkpoint)


LATENESS = "2 days"


def late_rows(orders: DataFrame, target: str, state: str, checkpoint: str) -> None:
    """Rows whose event time is behind the watermark of the files delivered before them."""
    spark = orders.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("order_id", iso_timestamp("order_timestamp").alias("order_timestamp"),
                            "source_file")
        before = (read_result(spark, state, LATEST_TIME_SCHEMA, keep_batch=True)
                  .where(F.col(BATCH) < batch_id).agg(F.max("max_ts")).first()[0])
        per_file = rows.groupBy("source_file").agg(F.max("order_timestamp").alias("file_max"))
        earlier = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
        seen = F.greatest(F.max("file_max").over(earlier), F.lit(before).cast("timestamp"))
        marks = per_file.select("source_file",
                                (seen - F.expr(f"INTERVAL {LATENESS}")).alias("watermark"))
        late = (rows.join(marks, "source_file")
                .where(F.col("order_timestamp") < F.col("watermark"))
                .select("order_id", "order_timestamp", "source_file", "watermark",
                        (F.unix_timestamp("watermark") - F.unix_timestamp("order_timestamp"))
                        .alias("lag_seconds")))
        _write_partition(late.withColumn(BATCH, F.lit(batch_id)), target)
        newest = per_file.agg(F.max("file_max").alias("max_ts"))
        _write_partition(newest.withColumn(BATCH, F.lit(batch_id)), state)

    _run(orders.writeStream.foreachBatch(process), checkpoint)


# --- jobs over a folder of delivered tables ----------------------------------------------------

def _order_stream(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.stream_table(spark, root, tables.ORDER_FEED)


def streaming_hourly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_hourly_sales")
    hourly_sales(_order_stream(spark, root), f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table")


def streaming_dedup_orders_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_dedup_orders")
    first_arrivals(_order_stream(spark, root), f"{run}/table", f"{run}/checkpoint")
    return read_result(spark, f"{run}/table", FIRST_ARRIVAL_SCHEMA)


def streaming_late_orders_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_late_orders")
    late_rows(_order_stream(spark, root), f"{run}/table", f"{run}/state", f"{run}/checkpoint")
    return read_result(spark, f"{run}/table", LATE_ROW_SCHEMA)


# --- reference SQL (DuckDB) for the tests ------------------------------------------------------

_ORDER_TIME_SQL = """
CASE WHEN regexp_matches(order_timestamp,
          '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
     THEN try_strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') END"""

STREAMING_HOURLY_SALES_SQL = f"""
WITH o AS (SELECT {_ORDER_TIME_SQL} AS ts,
                  (SELECT coalesce(sum(x.quantity), 0) FROM unnest(items) AS t(x)) AS units,
                  (SELECT coalesce(sum(x.quantity * x.price), 0) FROM unnest(items) AS t(x))
                    AS revenue
           FROM order_feed)
SELECT date_trunc('hour', ts) AS window_start,
       date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS rows, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM o WHERE ts IS NOT NULL GROUP BY 1, 2
"""

STREAMING_DEDUP_ORDERS_SQL = """
SELECT order_id, customer_id, order_status, payment_method, source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY source_file,
              order_status DESC NULLS LAST, payment_method DESC NULLS LAST,
              order_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
  FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1
"""

STREAMING_LATE_ORDERS_SQL = f"""
WITH o AS (SELECT order_id, {_ORDER_TIME_SQL} AS order_timestamp, source_file FROM order_feed),
f AS (SELECT source_file, max(order_timestamp) AS m FROM o GROUP BY 1),
w AS (SELECT source_file, max(m) OVER (ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING
                                         AND 1 PRECEDING) - INTERVAL 2 DAY AS watermark FROM f)
SELECT o.order_id, o.order_timestamp, o.source_file, w.watermark,
       CAST(epoch(w.watermark) - epoch(o.order_timestamp) AS BIGINT) AS lag_seconds
FROM o JOIN w USING (source_file) WHERE o.order_timestamp < w.watermark
"""
