"""Operators on a listing of the delivery store.

The listing is a DataFrame of (object_key, last_modified, size_bytes): either the
store's own listing table, or ``list_store`` over a mounted folder.  Arrival checks,
new-file selection and alerts are filters and one-pass aggregates over it, so a
listing of any length is handled by the cluster, never paged through on one machine.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.session import use_utc
from quaylake.sources.tables import FEED_FILES, read_table

INBOX_PREFIX = "source_files/"
ARCHIVE_PREFIX = "archive_files/"
LANDING_PREFIX = "landing/operational_data/"

# The three feeds and the whole-key patterns of their inbox files ("*" matches any run
# of characters, "/" and spaces included; matching is case-sensitive).
FEED_PATTERNS = [
    ("customers", "source_files/customers/customers_*.json"),
    ("orders", "source_files/orders/orders_*.json"),
    ("addresses", "source_files/addresses/addresses_*.csv"),
]


def glob_regex(pattern: str) -> str:
    """A whole-string regular expression for a key pattern whose only wildcard is ``*``."""
    return "^" + ".*".join(re.escape(part) for part in pattern.split("*")) + "$"


def feed_of(key: Column | str) -> Column:
    """The feed whose pattern the whole key matches, else null."""
    key = F.col(key) if isinstance(key, str) else key
    out = F.lit(None).cast("string")
    for feed, pattern in reversed(FEED_PATTERNS):
        out = F.when(key.rlike(glob_regex(pattern)), F.lit(feed)).otherwise(out)
    return out


def is_file(key: Column | str) -> Column:
    """True for object keys that are files, not directory markers."""
    key = F.col(key) if isinstance(key, str) else key
    return ~key.endswith("/")


def list_store(spark: SparkSession, root: str) -> DataFrame:
    """Listing of a store folder as (object_key, last_modified, size_bytes).

    Uses the ``binaryFile`` source without selecting ``content``, so no file is read;
    keys are paths relative to ``root``.  Spark's file listing skips empty files and
    names starting with ``_`` or ``.``.
    """
    base = root.rstrip("/")
    local = base.split("://", 1)[-1].lstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(base).select("path", "modificationTime", "length"))
    key = F.regexp_replace("path", "^.*?" + re.escape(local) + "/", "")
    return files.select(F.url_decode(key).alias("object_key"),
                        F.col("modificationTime").alias("last_modified"),
                        F.col("length").alias("size_bytes"))


def file_manifest(listing: DataFrame, prefix: str = INBOX_PREFIX) -> DataFrame:
    """Every file under ``prefix`` (directory markers skipped) with its matching feed."""
    return (listing.where(F.col("object_key").startswith(prefix) & is_file("object_key"))
            .select("object_key", "last_modified", "size_bytes",
                    feed_of("object_key").alias("feed")))


def feed_arrival_check(listing: DataFrame) -> DataFrame:
    """Exactly one row per feed: how many keys match its pattern, and whether any do."""
    counts = listing.agg(*[
        F.count_if(F.col("object_key").rlike(glob_regex(p))).alias(feed)
        for feed, p in FEED_PATTERNS])
    rows = F.array(*[F.struct(F.lit(feed).alias("feed"), F.col(feed).alias("matching_files"))
                     for feed, _ in FEED_PATTERNS])
    return (counts.select(F.inline(rows))
            .select("feed", "matching_files", (F.col("matching_files") > 0).alias("arrived")))


def new_files(listing: DataFrame, cutoff: str) -> DataFrame:
    """Inbox files modified strictly after ``cutoff`` (a UTC instant), any pattern."""
    return (listing.where(F.col("object_key").startswith(INBOX_PREFIX)
                          & is_file("object_key")
                          & (F.col("last_modified") > F.lit(cutoff).cast("timestamp")))
            .select("object_key", "last_modified", "size_bytes"))


class NoFilesCopied(RuntimeError):
    """Raised when a load selects no new file; no table refresh may follow."""


def files_to_copy(listing: DataFrame, cutoff: str) -> DataFrame:
    """One row with the number of new files; raises ``NoFilesCopied`` when it is 0."""
    counted = new_files(listing, cutoff).agg(F.count(F.lit(1)).alias("files_copied"))
    n = counted.first()["files_copied"]
    if not n:
        raise NoFilesCopied(f"no files were copied: nothing in {INBOX_PREFIX} is newer "
                            f"than {cutoff}")
    return counted


def load_alerts(listing: DataFrame, cutoff: str) -> DataFrame:
    """Feeds whose files are missing or not new, and a row when nothing is new at all."""
    newer = F.col("last_modified") > F.lit(cutoff).cast("timestamp")
    aggs = []
    for feed, pattern in FEED_PATTERNS:
        match = F.col("object_key").rlike(glob_regex(pattern))
        aggs += [F.count_if(match).alias(f"{feed}_all"),
                 F.count_if(match & newer).alias(f"{feed}_new")]
    inbox_new = F.col("object_key").startswith(INBOX_PREFIX) & is_file("object_key") & newer
    counted = listing.agg(*aggs, F.count_if(inbox_new).alias("inbox_new"))
    alerts = [F.struct(F.lit(feed).alias("feed"),
                       F.when(F.col(f"{feed}_all") == 0, F.lit("missing_files"))
                       .when(F.col(f"{feed}_new") == 0, F.lit("no_new_files")).alias("reason"))
              for feed, _ in FEED_PATTERNS]
    alerts.append(F.struct(F.lit("all").alias("feed"),
                           F.when(F.col("inbox_new") == 0, F.lit("nothing_copied"))
                           .alias("reason")))
    return counted.select(F.inline(F.array(*alerts))).where(F.col("reason").isNotNull())


# --- jobs over the delivery store's listing table ---------------------------------------

DEFAULT_CUTOFF = "2024-12-28 00:00:00"


def _listing(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, FEED_FILES)


def file_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    return file_manifest(_listing(spark, root))


def feed_arrival_check_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_arrival_check(_listing(spark, root))


def new_file_filter_job(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return new_files(_listing(spark, root), cutoff)


def load_alerts_job(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return load_alerts(_listing(spark, root), cutoff)


def empty_load_guard_job(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return files_to_copy(_listing(spark, root), cutoff)


# --- reference SQL (DuckDB) for the tests --------------------------------------------------

_FEED_OF_SQL = """CASE
  WHEN regexp_matches(object_key, '^source_files/customers/customers_.*\\.json$') THEN 'customers'
  WHEN regexp_matches(object_key, '^source_files/orders/orders_.*\\.json$') THEN 'orders'
  WHEN regexp_matches(object_key, '^source_files/addresses/addresses_.*\\.csv$') THEN 'addresses'
END"""

FILE_MANIFEST_SQL = f"""
SELECT object_key, last_modified, size_bytes, {_FEED_OF_SQL} AS feed
FROM feed_files WHERE starts_with(object_key, 'source_files/') AND NOT ends_with(object_key, '/')
"""

FEED_ARRIVAL_CHECK_SQL = f"""
WITH feeds(feed) AS (VALUES ('customers'), ('orders'), ('addresses')),
m AS (SELECT {_FEED_OF_SQL} AS feed FROM feed_files)
SELECT f.feed, count(m.feed) AS matching_files, count(m.feed) > 0 AS arrived
FROM feeds f LEFT JOIN m ON m.feed = f.feed GROUP BY f.feed
"""

NEW_FILE_FILTER_SQL = """
SELECT object_key, last_modified, size_bytes FROM feed_files
WHERE starts_with(object_key, 'source_files/') AND NOT ends_with(object_key, '/')
  AND last_modified > TIMESTAMPTZ '2024-12-28 00:00:00+00'
"""

LOAD_ALERTS_SQL = f"""
WITH feeds(feed) AS (VALUES ('customers'), ('orders'), ('addresses')),
m AS (SELECT {_FEED_OF_SQL} AS feed, last_modified > TIMESTAMPTZ '2024-12-28 00:00:00+00' AS new
      FROM feed_files),
per AS (SELECT f.feed, count(m.feed) AS n, count_if(m.new) AS n_new
        FROM feeds f LEFT JOIN m ON m.feed = f.feed GROUP BY f.feed)
SELECT feed, CASE WHEN n = 0 THEN 'missing_files' ELSE 'no_new_files' END AS reason
FROM per WHERE n = 0 OR n_new = 0
UNION ALL
SELECT 'all', 'nothing_copied' WHERE NOT EXISTS (
  SELECT 1 FROM feed_files WHERE starts_with(object_key, 'source_files/')
    AND NOT ends_with(object_key, '/') AND last_modified > TIMESTAMPTZ '2024-12-28 00:00:00+00')
"""

EMPTY_LOAD_GUARD_SQL = """
SELECT count(*) AS files_copied FROM feed_files
WHERE starts_with(object_key, 'source_files/') AND NOT ends_with(object_key, '/')
  AND last_modified > TIMESTAMPTZ '2024-12-28 00:00:00+00'
"""
