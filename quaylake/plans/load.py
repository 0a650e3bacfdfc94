"""One daily load end to end.

It checks which feeds arrived, lands and archives the new inbox files, and loads the landed files that
no earlier run has loaded, one delivery at a time: first those that had landed before, then the new ones by
the UTC date of their modification in the inbox. Each delivery is a run of its own (see
``deliveries``). One that breaks a fail rule is recorded and left out, and later ones load as usual.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.plans.deliveries import FAILED, RetailTables
from quaylake.sources import inbox, manifest, store


def _landed_key(path: Column) -> Column:
    """Lineage of a landed file: its key below the store root."""
    return F.regexp_replace(F.url_decode(path),
                            r"^.*?(" + manifest.LANDING_PREFIX.rstrip("/") + "/)", "$1")


def landed_files(spark: SparkSession, store_root: str) -> DataFrame:
    """The landed files of the three feeds: object_key, last_modified and feed. Empty files are left out.

    Files may be compressed, with ``.gz`` after their names.
    """
    landing = f"{store_root.rstrip('/')}/{manifest.LANDING_PREFIX.rstrip('/')}"
    name = F.regexp_replace("object_key", r"\.gz$", "")
    feed = manifest.feed_of(F.concat(F.lit(manifest.INBOX_PREFIX), name))
    return (manifest.list_store(spark, landing).withColumn("feed", feed).where("feed IS NOT NULL")
            .select(F.concat(F.lit(manifest.LANDING_PREFIX), F.col("object_key")).alias("object_key"),
                    "last_modified", "feed"))


def read_landed(spark: SparkSession, store_root: str, keys: dict[str, list[str]]) -> dict[str, DataFrame]:
    """The rows of landed files, given by feed, with all columns delivered. Blank lines are no rows."""
    feeds = {}
    for feed, own in keys.items():
        paths = [f"{store_root.rstrip('/')}/{key}" for key in sorted(own)]
        if feed == "addresses":
            lines = inbox.read_lines(spark, paths)
        else:
            lines = spark.read.text(paths, lineSep="\n").select(
                F.col("_metadata.file_path").alias("file_key"), F.col("value").alias("line"))
        lines = lines.where(F.trim("line") != "").withColumn("file_key", _landed_key(F.col("file_key")))
        feeds[feed] = {
            "customers": lambda: inbox.json_rows(lines, inbox.CUSTOMER_JSON_FIELDS),
            "orders": lambda: inbox.json_rows(lines, inbox.ORDER_JSON_FIELDS),
            "addresses": lambda: inbox.csv_rows(lines, {"customer_id": "bigint"})}[feed]()
    return feeds


def load_landed(tables: RetailTables, store_root: str, dates: DataFrame | None = None) -> list[int]:
    """Load the landed files that ``tables`` hasn't loaded yet; returns the numbers of the runs.

    A file that was overwritten since is new. ``dates`` (object_key, run_date) deals files to
    deliveries; the others come first, as one delivery. The new files are listed on the driver, as
    Spark's readers list the files of any table they read.
    """
    spark = tables.spark
    new = landed_files(spark, store_root).join(
        tables.read("loaded_files"), ["object_key", "last_modified"], "left_anti")
    if dates is not None:
        new = new.join(dates, "object_key", "left")
    else:
        new = new.withColumn("run_date", F.lit(None).cast("date"))
    deliveries: dict[dt.date | None, list] = {}
    for row in new.collect():
        deliveries.setdefault(row["run_date"], []).append(row)
    call, runs = uuid.uuid4().hex, []
    for date in sorted(deliveries, key=lambda day: day or dt.date.min):
        keys: dict[str, list[str]] = {}
        for row in deliveries[date]:
            keys.setdefault(row["feed"], []).append(row["object_key"])
        files = spark.createDataFrame([(row["object_key"], row["last_modified"]) for row in deliveries[date]],
                                      "object_key string, last_modified timestamp")
        runs.append(tables.load(f"{call}/{date or 'landed before'}", read_landed(spark, store_root, keys),
                                date, files))
    return runs


def daily_load(tables: RetailTables, listing: DataFrame, store_root: str, cutoff: str,
               raise_failures: bool = False) -> DataFrame:
    """Land and archive the inbox files that are newer than ``cutoff``, and load what has landed.

    Raises ``NoFilesCopied``, and loads nothing, when no inbox file is newer. Returns the run
    history of this load: a row per run and table with its status. Arrival and alert rows are stored
    in a folder of this load. With ``raise_failures``, a broken fail rule is raised after all
    deliveries were loaded, so a scheduler sees the load fail. A load that was stopped can be called again.
    """
    work = f"{tables.root}/loads/{uuid.uuid4().hex}"
    manifest.feed_arrival_check(listing).write.parquet(f"{work}/arrival")
    manifest.load_alerts(listing, cutoff).write.parquet(f"{work}/alerts")
    moved = store.transfer_new_files(listing, store_root, cutoff, work)
    dates = moved.join(listing, F.col("source_key") == F.col("object_key")).select(
        F.col("landed_key").alias("object_key"), F.to_date("last_modified").alias("run_date"))
    runs = load_landed(tables, store_root, dates)
    tables.register()
    history = tables.run_history().where(F.col("run_no").isin(runs))
    failed = history.where(F.col("status") == FAILED).select("run_no", "table_name", "broken_rules").collect()
    if raise_failures and failed:
        raise RuntimeError("deliveries broke fail rules: " + "; ".join(
            f"run {row['run_no']}, {row['table_name']}: {row['broken_rules']}" for row in failed))
    return history
