"""The retail tables, loaded delivery by delivery, each judged and committed by itself.

A run loads one delivery: it appends the rows to bronze, checks and casts them, merges them into the
keyed tables and brings the summaries up to date. It writes new folders only. At its end it adds its
rows to the ledger in one file, and with them the folders that now make up each table. So a run
counts as a whole or not at all: a stopped one leaves every table as it was, and can be repeated.

If the rows of a delivery break a fail rule, the table doesn't take them and the ledger says why. Tables
that read it are skipped in that run; later deliveries load as usual. ``recover`` loads the sound rows
of failed deliveries later and sets the broken ones aside.

What a run costs follows the delivery, not the history:

* Keyed tables are stored by bucket of their key. A run reads the buckets that its rows touch, merges the
  rows into them, and writes new versions of these. The log of earlier changes isn't read, and keys that a
  small delivery doesn't bring are copied as they are.
* The summaries come from stored partial results: amounts per customer and order, and for each day the
  set of its customers as bitmaps, which can be merged and counted without the day's order lines.
* ``compact`` merges the small files that many runs leave behind. Streams that ``follow`` a table go on
  as if nothing had happened.
* Bronze takes columns that a delivery brings for the first time. They are null in earlier rows, and a
  known column never changes its type.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaylake.functions.columns import line_amount
from quaylake.operators.orders import flatten_order_lines
from quaylake.operators.quality import RuleSet
from quaylake.plans import gold, retail
from quaylake.session import short_shuffles, use_utc
from quaylake.sources.inbox import ITEMS_TYPE
from quaylake.sources.tables import delete_folder

LEDGER = ("run_no int, delivery string, run_date date, table_name string, status string, as_of int, "
          "table_rows long, broken_rules string, "
          "rules array<struct<rule:string,action:string,evaluated:long,failed:long>>, columns string, "
          "parts array<struct<run:int,bucket:int,rows:long,path:string>>")

#: The same columns in Arrow, so that a run ends without starting Python workers for its few rows.
LEDGER_ROWS = pa.schema([
    ("run_no", pa.int32()), ("delivery", pa.string()), ("run_date", pa.date32()), ("table_name", pa.string()),
    ("status", pa.string()), ("as_of", pa.int32()), ("table_rows", pa.int64()), ("broken_rules", pa.string()),
    ("rules", pa.list_(pa.struct([("rule", pa.string()), ("action", pa.string()), ("evaluated", pa.int64()),
                                  ("failed", pa.int64())]))),
    ("columns", pa.string()),
    ("parts", pa.list_(pa.struct([("run", pa.int32()), ("bucket", pa.int32()), ("rows", pa.int64()),
                                  ("path", pa.string())])))])

LOADED, FAILED, SKIPPED = "loaded", "failed", "skipped"
#: Status of the tables that a compaction rewrote, and of all others in its run.
COMPACTED, UNCHANGED = "compacted", "unchanged"
#: How far each stream has read: the last run whose rows it has passed on.
READERS = "reader string, run_no int"
#: Up to so many changed rows, the other keys of a bucket are copied instead of being built anew.
FEW_CHANGES = 1_000_000
#: A load keeps its rows in many tables, so they are packed more tightly than by Spark's default.
COMPRESSION = "zstd"

CUSTOMER = ("customer_id bigint, customer_name string, date_of_birth date, email string, "
            "telephone string, created_date date")
ADDRESS = ("customer_id bigint, address_line_1 string, city string, state string, postcode string, "
           "created_date date")
ORDER = ("order_id bigint, customer_id bigint, order_timestamp timestamp, order_status string, "
         "payment_method string")


@dataclass(frozen=True)
class Table:
    """A table of the load: its columns at first, and the tables that it is made from."""

    name: str
    layer: str
    comment: str
    columns: str
    reads: tuple[str, ...] = ()


TABLES = {table.name: table for table in (
    Table("loaded_files", "log", "Files that were loaded, by key and modification time",
          "object_key string, last_modified timestamp"),
    Table("bronze_customers", "bronze", "Customer records as delivered",
          "customer_id bigint, customer_name string, date_of_birth string, telephone string, email string, "
          "created_date string, input_file_path string, ingestion_timestamp timestamp"),
    Table("bronze_orders", "bronze", "Orders with nested items as delivered",
          f"order_id bigint, customer_id bigint, order_timestamp string, payment_method string, "
          f"items {ITEMS_TYPE}, order_status string, input_file_path string, ingestion_timestamp timestamp"),
    Table("bronze_addresses", "bronze", "Address records as delivered",
          "customer_id bigint, address_line_1 string, city string, state string, postcode string, "
          "created_date string, input_file_path string, ingestion_date timestamp"),
    Table("silver_customers_clean", "silver", "Checked customer changes", CUSTOMER, ("bronze_customers",)),
    Table("silver_orders_clean", "silver", "Checked orders",
          f"{ORDER}, items {ITEMS_TYPE}, input_file_path string", ("bronze_orders",)),
    Table("silver_addresses_clean", "silver", "Checked address changes", ADDRESS, ("bronze_addresses",)),
    Table("silver_customers", "silver", "Latest details of each customer", CUSTOMER,
          ("silver_customers_clean",)),
    Table("silver_addresses", "silver", "Address history of each customer",
          f"{ADDRESS}, __START_AT date, __END_AT date", ("silver_addresses_clean",)),
    Table("silver_orders", "silver", "Order lines",
          f"{ORDER}, item_id bigint, item_name string, item_price bigint, item_quantity bigint, "
          f"item_category string", ("silver_orders_clean",)),
    Table("customer_orders", "partial", "Amounts per customer and order",
          "customer_id bigint, order_id bigint, units bigint, amount bigint, first_date date, last_date date",
          ("silver_orders",)),
    Table("daily_customers", "partial", "Order lines and customers per order day, in slices of customer ids",
          "order_date date, slice bigint, lines bigint, revenue bigint, members binary", ("silver_orders",)),
    Table("customer_order_summary", "gold", "Order summary of each customer",
          "customer_id bigint, customer_name string, date_of_birth date, telephone string, email string, "
          "address_line_1 string, city string, state string, postcode string, total_orders bigint, "
          "total_items_ordered bigint, total_order_amount bigint, avg_order_value double, "
          "first_order_date date, last_order_date date, customer_lifetime_days int",
          ("silver_customers", "silver_addresses", "customer_orders")),
    Table("gold_sales_summary", "gold", "Sales of each day",
          "order_date date, total_orders bigint, total_revenue bigint, total_customers bigint, "
          "average_order_value double", ("daily_customers",)),
    Table("set_aside", "log", "Rows that break fail rules, left out when their delivery was recovered",
          "table_name string, source_file string, broken_rules array<string>, row string"),
)}
def _levels() -> list[list[str]]:
    """Tables in the order of a run: those of one level don't need each other. Logs come last."""
    depth: dict[str, int] = {}
    for table in TABLES.values():
        depth[table.name] = 99 if table.layer == "log" else 1 + max([depth[t] for t in table.reads], default=-1)
    return [[name for name in depth if depth[name] == level] for level in sorted(set(depth.values()))]


PUBLISHED = [table.name for table in TABLES.values() if table.layer in ("bronze", "silver", "gold")]
BRONZE = {"customers": "bronze_customers", "orders": "bronze_orders", "addresses": "bronze_addresses"}
LOAD_TIME = {"bronze_customers": "ingestion_timestamp", "bronze_orders": "ingestion_timestamp",
             "bronze_addresses": "ingestion_date"}


# --- partial results ------------------------------------------------------------------------------

def customer_orders(lines: DataFrame) -> DataFrame:
    """Units, amount and order days of each customer's orders, from order lines."""
    day = F.to_date("order_timestamp")
    return lines.groupBy("customer_id", "order_id").agg(
        F.sum("item_quantity").alias("units"),
        F.sum(line_amount("item_quantity", "item_price")).alias("amount"),
        F.min(day).alias("first_date"), F.max(day).alias("last_date"))


def merged_customer_orders(parts: DataFrame) -> DataFrame:
    return parts.groupBy("customer_id", "order_id").agg(
        F.sum("units").alias("units"), F.sum("amount").alias("amount"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def daily_customers(lines: DataFrame) -> DataFrame:
    """Lines, revenue and customers of each order day; a bitmap holds the customers of one slice of ids."""
    return lines.groupBy(F.to_date("order_timestamp").alias("order_date"),
                         F.bitmap_bucket_number("customer_id").alias("slice")).agg(
        F.count("order_id").alias("lines"),
        F.sum(line_amount("item_price", "item_quantity")).alias("revenue"),
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("members"))


def merged_daily_customers(parts: DataFrame) -> DataFrame:
    return parts.groupBy("order_date", "slice").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"),
        F.bitmap_or_agg("members").alias("members"))


def sales_of_days(parts: DataFrame) -> DataFrame:
    """The daily sales summary from merged ``daily_customers``."""
    return (parts.groupBy("order_date").agg(
        F.sum("lines").alias("total_orders"), F.sum("revenue").alias("total_revenue"),
        F.sum(F.bitmap_count("members")).alias("total_customers"))
        .withColumn("average_order_value",
                    F.try_divide(F.col("total_revenue"), F.col("total_orders")).cast("double")))


def summary_of_customers(customers: DataFrame, addresses: DataFrame, orders: DataFrame) -> DataFrame:
    """The customer order summary from merged ``customer_orders`` and the address history."""
    measures = orders.groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"), F.sum("units").alias("total_items_ordered"),
        F.sum("amount").alias("total_order_amount"), F.min("first_date").alias("first_order_date"),
        F.max("last_date").alias("last_order_date"))
    return gold.join_summary(customers, retail.current_addresses(addresses), measures)


# --- the load ------------------------------------------------------------------------------------------

class RetailTables:
    """The retail tables below ``root``; ``buckets`` is fixed for the life of the tables.

    ``only`` names the tables to keep, for loads that need just some; those they are made from are kept too.
    It is fixed as well. Only one run may be under way at a time. Readers go on undisturbed, as no file is
    ever changed.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16, only: Iterable[str] = TABLES):
        use_utc(spark)
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self.database = "quaylake_" + uuid.uuid5(uuid.NAMESPACE_URL, self.root).hex[:12]
        self.names, more = set(), set(only) | {"loaded_files", "set_aside"}
        while more:
            self.names |= more
            more = {source for name in more for source in TABLES[name].reads} - self.names
        self.written: set[str] = set()
        self.replaced: list = []
        spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(f"{self.root}/ledger")
        ledger = self.ledger()
        last = ledger.agg(F.max("run_no")).first()[0]
        self.run_no = -1 if last is None else last
        self.state = {row["table_name"]: row for row in ledger.where(F.col("run_no") == self.run_no).collect()}
        self.deliveries = {row[0] for row in ledger.select("delivery").distinct().collect()}

    # --- reading

    def ledger(self) -> DataFrame:
        """One row per run and table, partial results included."""
        return self.spark.read.schema(LEDGER).parquet(f"{self.root}/ledger")

    def columns(self, table: str) -> str:
        return self.state[table]["columns"] if table in self.state else TABLES[table].columns

    def parts(self, table: str) -> list:
        return list(self.state[table]["parts"]) if table in self.state else []

    def read(self, table: str, parts: list | None = None) -> DataFrame:
        """A snapshot of a table, which later runs don't change, or only some ``parts`` of it."""
        parts = self.parts(table) if parts is None else parts
        if not parts:
            return self.spark.createDataFrame([], self.columns(table))
        return self.spark.read.schema(self.columns(table)).parquet(*[part["path"] for part in parts])

    def run_history(self) -> DataFrame:
        """Per run and published table: its status, its rows after the run and the fail rules broken."""
        return (self.ledger().where(F.col("table_name").isin(PUBLISHED))
                .select("run_no", "run_date", "table_name", "status", "table_rows", "broken_rules"))

    def rule_history(self) -> DataFrame:
        """Per run and quality rule that judged rows: how many, and how many broke it."""
        return (self.ledger().select("run_no", "run_date", "table_name", F.inline("rules"))
                .where("evaluated > 0"))

    # --- writing

    def _bucket(self, key: str):
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _write(self, table: str, rows: DataFrame, key: str | None = None) -> list[dict]:
        """Write rows as new parts, one for each bucket if there is a ``key``."""
        run, path = self.run_no + 1, f"{self.root}/tables/{table}/{self.run_no + 1}-{uuid.uuid4().hex}"
        names = T.StructType.fromDDL(self.columns(table)).fieldNames()
        rows = rows.select(*names)
        if key is None:
            rows.write.parquet(path, compression=COMPRESSION)
            self.written.add(path)
            count = self.spark.read.schema(self.columns(table)).parquet(path).count()
            return [{"run": run, "bucket": None, "rows": count, "path": path}] if count else []
        (rows.withColumn("_bucket", self._bucket(key)).repartition("_bucket")
         .write.partitionBy("_bucket").parquet(path, compression=COMPRESSION))
        written = (self.spark.read.schema(f"{self.columns(table)}, _bucket int").parquet(path)
                   .groupBy("_bucket").count().collect())
        return [{"run": run, "bucket": row["_bucket"], "rows": row["count"],
                 "path": f"{path}/_bucket={row['_bucket']}"} for row in written]

    def _merge(self, table: str, changes: DataFrame, key: str,
               build: Callable[[DataFrame], DataFrame]) -> list:
        """Bring the buckets that ``changes`` touch up to date: ``build`` over their rows and the changes."""
        touched = dict(map(tuple, changes.groupBy(self._bucket(key)).count().collect()))
        kept = [part for part in self.parts(table) if part["bucket"] not in touched]
        before = self.read(table, [part for part in self.parts(table) if part["bucket"] in touched])
        if len(kept) == len(self.parts(table)):
            return kept + self._write(table, build(changes), key)
        if sum(touched.values()) > FEW_CHANGES:
            return kept + self._write(table, build(before.select(*changes.columns).unionByName(changes)), key)
        changed = F.broadcast(changes.select(F.col(key).alias("_changed")).distinct())
        same = F.col(key).eqNullSafe(F.col("_changed"))
        rows = build(before.join(changed, same, "left_semi").select(*changes.columns).unionByName(changes))
        return kept + self._write(table, before.join(changed, same, "left_anti").unionByName(
            rows.select(*before.columns)), key)

    # --- a run

    def _new_rows(self, table: str, runs: set[int]) -> DataFrame | None:
        parts = [part for part in self.parts(table) if part["run"] in runs]
        return self.read(table, parts) if parts else None

    def _append_bronze(self, table: str, rows: DataFrame | None, load_time: dt.datetime) -> dict:
        if rows is None:
            return {}
        known = T.StructType.fromDDL(self.columns(table)).fieldNames()
        rows = rows.withColumn(LOAD_TIME[table], F.lit(load_time).cast("timestamp"))
        added = [f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema
                 if field.name not in known]
        columns = ", ".join([self.columns(table), *added])
        types = {field.name: field.dataType for field in T.StructType.fromDDL(columns)}
        self.state[table] = {"columns": columns, "parts": self.parts(table)}
        rows = rows.select(*[
            (F.col(name).try_cast(kind) if rows.schema[name].dataType != kind else F.col(name)).alias(name)
            if name in rows.columns else F.lit(None).cast(kind).alias(name) for name, kind in types.items()])
        return {"parts": self.parts(table) + self._write(table, rows)}

    def _append_checked(self, rules: RuleSet, rows: DataFrame | None, recovering: bool) -> dict:
        """Append the rows to the rules' table if none breaks a fail rule, or only the sound ones."""
        if rows is None:
            return {}
        counted = [{"rule": row["rule"], "action": row["action"], "failed": row["failed_records"],
                    "evaluated": row["passed_records"] + row["failed_records"]}
                   for row in rules.metrics(rows).collect()]
        broken = sorted(row["rule"] for row in counted if row["action"] == "fail" and row["failed"])
        if broken and recovering:
            self._set_aside(rules, rows)
            for rule in rules.fail_rules():
                rows = rows.where(rule.passed())
        elif broken:
            return {"status": FAILED, "broken_rules": ",".join(broken), "rules": counted}
        return {"rules": counted, "parts": self.parts(rules.table)
                + self._write(rules.table, rules.keep_valid(rows))}

    def _set_aside(self, rules: RuleSet, rows: DataFrame) -> None:
        """Store the rows that break a fail rule, with their file and what they break."""
        broken = F.array_compact(F.array(*[F.when(~rule.passed(), rule.name) for rule in rules.fail_rules()]))
        values = [name for name in rows.columns if name != "input_file_path"]
        self.aside.extend(self._write("set_aside", rows.where(F.size(broken) > 0).select(
            F.lit(rules.table).alias("table_name"), F.col("input_file_path").alias("source_file"),
            broken.alias("broken_rules"), F.to_json(F.struct(*values)).alias("row"))))

    def _keyed(self, table: str, source: str, build: Callable[[DataFrame], DataFrame]) -> dict:
        changes = self._new_rows(source, {self.run_no + 1})
        return {"parts": self._merge(table, changes, "customer_id", build)} if changes is not None else {}

    def _partial(self, table: str, key: str, first: Callable, merged: Callable) -> dict:
        lines = self._new_rows("silver_orders", {self.run_no + 1})
        return {"parts": self._merge(table, first(lines), key, merged)} if lines is not None else {}

    def _refresh_gold(self, table: str, sources: list[str], key: str,
                      build: Callable[..., DataFrame]) -> dict:
        """Compute anew the buckets that changed in any source since the table was last refreshed."""
        as_of = self.state[table]["as_of"] if table in self.state else -1
        stale = {part["bucket"] for source in sources for part in self.parts(source) if part["run"] > as_of}
        if not stale:
            return {}
        rows = build(*[self.read(source, [part for part in self.parts(source) if part["bucket"] in stale])
                       for source in sources])
        return {"parts": [part for part in self.parts(table) if part["bucket"] not in stale]
                + self._write(table, rows, key)}

    def _log(self, table: str, rows: DataFrame | None) -> dict:
        return {} if rows is None else {"parts": self.parts(table) + self._write(table, rows)}

    def _steps(self, feeds: dict[str, DataFrame], files: DataFrame | None, load_time: dt.datetime,
               failed: dict[str, set[int]]) -> dict[str, Callable[[], dict]]:
        """What a run does for each table; ``failed`` names the runs whose rows each table still lacks."""
        def checked(rules: RuleSet, source: str, typed: Callable) -> Callable[[], dict]:
            def step() -> dict:
                rows = self._new_rows(source, {self.run_no + 1} | failed.get(rules.table, set()))
                return self._append_checked(rules, None if rows is None else typed(rows), bool(failed))
            return step

        def with_file(typed: Callable) -> Callable:
            return lambda rows: typed(rows, "input_file_path")

        steps = {table: (lambda table=table, feed=feed: self._append_bronze(table, feeds.get(feed), load_time))
                 for feed, table in BRONZE.items()}
        return steps | {
            "loaded_files": lambda: self._log("loaded_files", files),
            "set_aside": lambda: {"parts": self.parts("set_aside") + self.aside},
            "silver_customers_clean": checked(retail.CUSTOMER_RULES, "bronze_customers",
                                              with_file(retail.typed_customers)),
            "silver_orders_clean": checked(retail.ORDER_RULES, "bronze_orders",
                                           with_file(retail.typed_orders)),
            "silver_addresses_clean": checked(retail.ADDRESS_RULES, "bronze_addresses",
                                              with_file(retail.typed_addresses)),
            "silver_customers": lambda: self._keyed("silver_customers", "silver_customers_clean",
                                                    retail.latest_customers),
            "silver_addresses": lambda: self._keyed("silver_addresses", "silver_addresses_clean",
                                                    retail.address_history),
            "silver_orders": checked(retail.ORDER_LINE_RULES, "silver_orders_clean",
                                     lambda rows: flatten_order_lines(rows, "input_file_path")),
            "customer_orders": lambda: self._partial("customer_orders", "customer_id", customer_orders,
                                                     merged_customer_orders),
            "daily_customers": lambda: self._partial("daily_customers", "order_date", daily_customers,
                                                     merged_daily_customers),
            "customer_order_summary": lambda: self._refresh_gold(
                "customer_order_summary", ["silver_customers", "silver_addresses", "customer_orders"],
                "customer_id", summary_of_customers),
            "gold_sales_summary": lambda: self._refresh_gold(
                "gold_sales_summary", ["daily_customers"], "order_date", sales_of_days),
        }

    def _entry(self, table: str, outcome: dict, delivery: str, run_date: dt.date | None, last) -> dict:
        """The ledger's row of a table after this run; ``last`` is that of the run before."""
        parts = outcome.get("parts", self.parts(table))
        loaded = outcome["status"] == LOADED
        return {"run_no": self.run_no + 1, "delivery": delivery, "run_date": run_date, "table_name": table,
                "as_of": self.run_no + 1 if loaded else last["as_of"] if last else -1,
                "table_rows": sum(part["rows"] for part in parts), "columns": self.columns(table), **outcome,
                "parts": [part if isinstance(part, dict) else part.asDict() for part in parts]}

    def _run(self, delivery: str, run_date: dt.date | None, feeds: dict[str, DataFrame],
             files: DataFrame | None = None, failed: dict[str, set[int]] | None = None) -> int:
        before = dict(self.state)
        load_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        steps, rows = self._steps(feeds, files, load_time, failed or {}), []
        self.aside: list[dict] = []

        def step(table: str) -> dict:
            if all(self.state[source]["status"] == LOADED for source in TABLES[table].reads):
                return {"status": LOADED, "broken_rules": None, "rules": []} | steps[table]()
            return {"status": SKIPPED, "broken_rules": None, "rules": []}
        try:
            # The jobs of one level share the cluster.
            with short_shuffles(self.spark), ThreadPoolExecutor() as pool:
                for level in _levels():
                    level = [table for table in level if table in self.names]
                    for table, outcome in zip(level, list(pool.map(step, level))):
                        rows.append(self._entry(table, outcome, delivery, run_date, before.get(table)))
                        self.state[table] = rows[-1]
            self._commit(rows)
        except BaseException:
            self.state = before
            raise
        return self.run_no

    def _commit(self, rows: list[dict]) -> None:
        """End a run: add its rows to the ledger in one file."""
        (self.spark.createDataFrame(pa.Table.from_pylist(rows, LEDGER_ROWS)).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/ledger"))
        self.run_no += 1
        self.deliveries |= {row["delivery"] for row in rows}

    def load(self, delivery: str, feeds: dict[str, DataFrame], run_date: dt.date | None = None,
             files: DataFrame | None = None) -> int | None:
        """Load one delivery; returns its run number, or None if it was loaded before.

        ``feeds`` holds the rows of customers, orders and addresses as delivered, with the
        file each came from as ``input_file_path``; a feed can be missing. Columns unknown to
        bronze are added to it. ``delivery`` names the delivery for good. ``files`` (object_key,
        last_modified) is kept in the table ``loaded_files``.
        """
        if delivery in self.deliveries:
            return None
        return self._run(delivery, run_date, feeds, files)

    def recover(self) -> int | None:
        """Load the sound rows of failed deliveries; returns the run number, or None if there is nothing.

        Rows that break a fail rule are set aside, of an order only the lines that do. The tables are
        then the same as if these rows had never been delivered.
        """
        failed = self._failed_runs()
        if not failed:
            return None
        return self._run(f"recovery {self.run_no + 1}", None, {}, failed=failed)

    def _failed_runs(self) -> dict[str, set[int]]:
        """The runs whose rows each table still lacks because they broke a fail rule."""
        ledger = self.ledger()
        done = ledger.where("delivery LIKE 'recovery %'").agg(F.max("run_no")).first()[0]
        failed: dict[str, set[int]] = {}
        for row in ledger.where((F.col("status") == FAILED) & (F.col("run_no") > F.lit(
                -1 if done is None else done))).select("table_name", "run_no").collect():
            failed.setdefault(row["table_name"], set()).add(row["run_no"])
        return failed

    # --- compaction, and streams that go on through it

    def follow(self, table: str, reader: str, process: Callable[[DataFrame, int], None]) -> None:
        """Pass on the rows that a table gained since ``reader`` last followed it, then return.

        The first call passes on all rows there are. ``process(rows, batch_id)`` must replace what it wrote
        for the same ``batch_id``: if it was stopped, it gets these rows again. Only for tables that grow by
        appending, which keyed ones don't.
        """
        self._check_appended(table)
        places = f"{self.root}/readers"

        def passed(run: int) -> None:
            self.spark.createDataFrame([(reader, run)], READERS).coalesce(1).write.mode("append").parquet(places)

        def batch(ledger: DataFrame, batch_id: int) -> None:
            runs = sorted(ledger.where(F.col("table_name") == table).select("run_no", "parts").collect())
            if batch_id == 0:
                parts = runs[-1]["parts"] if runs else []
            else:  # a compaction writes no part of its own run, so none of its rows count as new
                parts = [part for row in runs for part in row["parts"] if part["run"] == row["run_no"]]
            if parts:
                process(self.read(table, parts), batch_id)
            if runs:
                passed(runs[-1]["run_no"])

        passed(-1)  # from now on, no file is removed that the first batch may need
        (self.spark.readStream.schema(LEDGER).parquet(f"{self.root}/ledger").writeStream.foreachBatch(batch)
         .option("checkpointLocation", f"{self.root}/checkpoints/{reader}").trigger(availableNow=True)
         .start().awaitTermination())

    def _check_appended(self, table: str) -> None:
        if any(part["bucket"] is not None for part in self.parts(table)):
            raise ValueError(f"{table} is kept by key, not appended to")

    def file_sizes(self, parts: list) -> dict[str, list[int]]:
        """The sizes of the data files in each part, in bytes; no file is read."""
        if not parts:
            return {}
        files = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                 .load([part["path"] for part in parts]).select("path", "length"))
        sizes = {row["folder"]: row["sizes"] for row in files.groupBy(
            F.regexp_extract("path", "([^/]+)/[^/]+$", 1).alias("folder"))
            .agg(F.collect_list("length").alias("sizes")).collect()}
        return {part["path"]: sizes[part["path"].rsplit("/", 1)[1]] for part in parts}

    def compact(self, names: Iterable[str], target_bytes: int = 128 << 20) -> int | None:
        """Merge small files of appended tables into files of about ``target_bytes``; returns the run number.

        Afterwards at most one of a table's files is smaller than half of that. Rows that a failed table
        still has to recover stay in their own files. Returns None if there is nothing to merge. The files
        replaced stay readable until ``remove_replaced`` is called.
        """
        failed, merged, replaced = self._failed_runs(), {}, []
        for table in names:
            self._check_appended(table)
            held = set().union(*[runs for name, runs in failed.items() if table in TABLES[name].reads])
            parts = self.parts(table)
            sizes = self.file_sizes(parts)
            small = [part for part in parts
                     if part["run"] not in held and min(sizes[part["path"]]) < target_bytes / 2]
            lengths = [length for part in small for length in sizes[part["path"]]]
            if len(lengths) > 1:
                merged[table] = [part for part in parts if part not in small] + self._merged_files(
                    table, small, lengths, target_bytes)
                replaced += small
        if not merged:
            return None
        rows = [self._entry(table, {"status": UNCHANGED, "broken_rules": None, "rules": []}
                            | ({"status": COMPACTED, "parts": merged[table]} if table in merged else {}),
                            f"compaction {self.run_no + 1}", None, last) for table, last in self.state.items()]
        self._commit(rows)
        self.state = {row["table_name"]: row for row in rows}
        self.replaced += replaced
        return self.run_no

    def _merged_files(self, table: str, parts: list, lengths: list[int], target_bytes: int) -> list[dict]:
        """Write the rows of ``parts`` into few files, as one part that counts as old as the newest of them."""
        rows, size, files = self.read(table, parts), sum(lengths), len(lengths)
        while True:
            files = max(1, min(files, size // target_bytes))
            written = self._write(table, rows.repartition(files))
            found = self.file_sizes(written)[written[0]["path"]]
            if files == 1 or sum(length < target_bytes / 2 for length in found) < 2:
                return [written[0] | {"run": max(part["run"] for part in parts)}]
            delete_folder(written[0]["path"])  # merged rows took less room than their small files
            size, files = sum(found), files - 1

    def remove_replaced(self) -> int:
        """Remove files that a compaction replaced and no stream still has to read; returns their parts' number.

        Only files that this object wrote are removed; older ones are left for the storage's own
        retention. Call it when no snapshot from before the compaction is in use.
        """
        try:
            places = self.spark.read.schema(READERS).parquet(f"{self.root}/readers")
            passed = places.groupBy("reader").agg(F.max("run_no").alias("run")).agg(F.min("run")).first()[0]
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            passed = self.run_no  # nobody follows these tables
        gone = [part for part in self.replaced if part["path"] in self.written and part["run"] <= passed]
        for part in gone:
            delete_folder(part["path"])
        self.replaced = [part for part in self.replaced if part not in gone]
        return len(gone)

    def register(self) -> str:
        """Make every published table readable by name in the session's catalog; returns the database."""
        run_sql, quoted = self.spark.sql, lambda text: text.replace("'", "\\'")
        run_sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{quoted(self.root)}/catalog'")
        for name in [name for name in PUBLISHED if name in self.names]:
            info = TABLES[name]
            table, folder = f"{self.database}.{name}", f"{self.root}/tables/{name}"
            paths = ",".join(part["path"][len(folder) + 1:] for part in self.parts(name))
            place = quoted(f"{folder}/{{{paths}}}" if "," in paths else f"{folder}/{paths or 'empty'}")
            run_sql(f"CREATE TABLE IF NOT EXISTS {table} ({self.columns(name)}) USING parquet "
                    f"LOCATION '{place}' COMMENT '{info.comment}' TBLPROPERTIES ('quality' = '{info.layer}')")
            known = self.spark.table(table).columns
            added = [field for field in T.StructType.fromDDL(self.columns(name)) if field.name not in known]
            if added:
                run_sql(f"ALTER TABLE {table} ADD COLUMNS (" + ", ".join(
                    f"`{field.name}` {field.dataType.simpleString()}" for field in added) + ")")
            run_sql(f"ALTER TABLE {table} SET LOCATION '{place}'")
            self.spark.catalog.refreshTable(table)
        return self.database
