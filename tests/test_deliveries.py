"""Runs of made-up deliveries: split, order, broken rows, stops and new columns."""

import datetime as dt
import glob
import random

import pytest
from pyspark.sql import functions as F

from quaylake.plans import deliveries, gold, retail
from quaylake.plans.deliveries import RetailTables
from quaylake.session import new_run_dir
from quaylake.sources.inbox import ITEMS_TYPE

CUSTOMER = ("customer_id long, customer_name string, date_of_birth string, telephone string, email string, "
            "created_date string, input_file_path string")
ADDRESS = ("customer_id long, address_line_1 string, city string, state string, postcode string, "
           "created_date string, input_file_path string")
ORDER = (f"order_id long, customer_id long, order_timestamp string, payment_method string, items {ITEMS_TYPE}, "
         f"order_status string, input_file_path string")


def _item(item, price, quantity):
    return ("Audio", None, item, f"Item {item}", price, quantity)


def _rows(number, seed=3, count=60):
    """Invented changes and orders of few customers, with repeats, ties and late dates."""
    source = random.Random(seed * 100 + number)
    day = lambda: f"2024-{source.randrange(1, 4):02}-{source.randrange(1, 28):02}"
    customers = [(source.randrange(20), source.choice(["Ann", "Bob", None]), "1990-01-01", None,
                  source.choice(["a@x", "b@x"]), source.choice([day(), day(), None]), f"c{number}")
                 for _ in range(count)]
    addresses = [(source.randrange(20), source.choice(["1 Elm St", "2 Oak St", None]), "Town", None, "01234", day(),
                  f"a{number}") for _ in range(count)]
    orders = [(source.randrange(50), source.randrange(20), f"{day()} 10:00:00", "card", source.choice([None, [], [
        _item(source.randrange(5), source.choice([3, None]), source.choice([1, 2, None])) for _ in range(2)]]),
        "done", f"o{number}") for _ in range(count)]
    return customers, addresses, orders


def _feeds(spark, customers=(), addresses=(), orders=()):
    return {"customers": spark.createDataFrame(list(customers), CUSTOMER),
            "addresses": spark.createDataFrame(list(addresses), ADDRESS),
            "orders": spark.createDataFrame(list(orders), ORDER)}


def _content(df):
    return sorted((tuple(map(str, row)) for row in df.collect()))


def _assert_equal_to_batch(tables, feeds):
    """The tables hold what one computation over all delivered rows gives."""
    customers = retail.CUSTOMER_RULES.keep_valid(retail.typed_customers(feeds["customers"]))
    addresses = retail.ADDRESS_RULES.keep_valid(retail.typed_addresses(feeds["addresses"]))
    lines = retail.order_lines(retail.typed_orders(feeds["orders"]))
    latest, history = retail.latest_customers(customers), retail.address_history(addresses)
    expected = {"silver_customers": latest, "silver_addresses": history, "silver_orders": lines,
                "customer_order_summary": gold.customer_order_summary(
                    latest, retail.current_addresses(history), lines),
                "gold_sales_summary": gold.daily_sales(lines)}
    for table, rows in expected.items():
        assert _content(tables.read(table).select(*rows.columns)) == _content(rows), table


@pytest.fixture()
def tables(spark):
    return RetailTables(spark, new_run_dir(spark, "t_deliveries"), buckets=3)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_any_order_of_deliveries_equals_one_batch(spark, tables, order):
    made = [_rows(number) for number in range(3)]
    for number in order:
        assert tables.load(f"day {number}", _feeds(spark, *made[number])) is not None
    assert tables.load("day 1", _feeds(spark, *made[1])) is None  # loaded before
    every = _feeds(spark, *[sum((list(rows[kind]) for rows in made), []) for kind in range(3)])
    _assert_equal_to_batch(tables, every)
    assert tables.run_history().count() == 3 * 11


def test_later_deliveries_load_after_a_broken_one(spark, tables):
    first, broken, last = (_rows(number, seed=5) for number in range(3))
    tables.load("first", _feeds(spark, *first))
    before = _content(tables.read("customer_order_summary"))
    bad = [(None, 1, None, None, None, "done", "o1"), (77, None, None, None, None, "done", "o1")]
    tables.load("broken", _feeds(spark, *broken[:2], broken[2] + bad), dt.date(2024, 5, 1))
    status = {r.table_name: (r.status, r.broken_rules) for r in tables.run_history().where("run_no = 1").collect()}
    assert status["silver_orders_clean"] == ("failed", "valid_customer_id,valid_order_id")
    assert [status[t][0] for t in ("silver_orders", "customer_order_summary", "gold_sales_summary")] == ["skipped"] * 3
    assert status["silver_addresses"] == ("loaded", None)
    assert _content(tables.read("customer_order_summary")) == before
    tables.load("last", _feeds(spark, *last))
    sound = _feeds(spark, *[first[kind] + broken[kind] + last[kind] for kind in (0, 1)], first[2] + last[2])
    _assert_equal_to_batch(tables, sound)
    judged = {(r.run_no, r.rule): (r.evaluated, r.failed) for r in tables.rule_history().collect()}
    assert judged[1, "valid_order_id"] == (62, 1) and (1, "valid_item_id") not in judged

    # The sound rows of the broken delivery come later, as if the bad ones had never been delivered.
    assert tables.recover() == 3
    _assert_equal_to_batch(tables, _feeds(
        spark, *[first[kind] + broken[kind] + last[kind] for kind in range(3)]))
    aside = tables.read("set_aside").collect()
    assert sorted(r.broken_rules for r in aside) == [["valid_customer_id"], ["valid_order_id"]]
    assert {r.source_file for r in aside} == {"o1"}
    assert tables.recover() is None


def test_only_the_line_without_an_item_is_set_aside(spark, tables):
    order = (1, 1, "2024-01-01 10:00:00", "card", [_item(None, 1, 1), _item(2, 5, 3)], "done", "o1")
    tables.load("one", _feeds(spark, orders=[order]))
    status = {r.table_name: r.status for r in tables.run_history().collect()}
    assert (status["silver_orders_clean"], status["silver_orders"]) == ("loaded", "failed")
    tables.recover()
    assert [(r.order_id, r.item_id) for r in tables.read("silver_orders").collect()] == [(1, 2)]
    assert [(r.table_name, r.source_file) for r in tables.read("set_aside").collect()] == [("silver_orders", "o1")]
    assert tables.read("gold_sales_summary").first().total_revenue == 15


@pytest.mark.parametrize("stop", ["silver_customers", "set_aside"])
def test_a_stopped_run_changes_nothing_and_can_be_repeated(spark, tables, stop, monkeypatch):
    first, second = _rows(0, seed=8), _rows(1, seed=8)
    tables.load("first", _feeds(spark, *first))
    before = {table: _content(tables.read(table)) for table in deliveries.PUBLISHED}
    write = RetailTables._write

    def stopped(self, table, *rest):
        if table == stop:
            raise KeyboardInterrupt
        return write(self, table, *rest)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(RetailTables, "_write", stopped)
        if stop == "set_aside":
            patch.setattr(RetailTables, "_log", lambda self, table, rows: stopped(self, "set_aside"))
        tables.load("second", _feeds(spark, *second))
    reopened = RetailTables(spark, tables.root, buckets=3)
    assert {table: _content(reopened.read(table)) for table in deliveries.PUBLISHED} == before
    assert reopened.load("second", _feeds(spark, *second)) == 1
    _assert_equal_to_batch(reopened, _feeds(spark, *[first[kind] + second[kind] for kind in range(3)]))


def test_a_small_delivery_rewrites_only_its_buckets(spark):
    tables = RetailTables(spark, new_run_dir(spark, "t_buckets"), buckets=16)
    tables.load("first", _feeds(spark, *_rows(0, count=200)))
    before = {part["path"] for part in tables.parts("silver_customers")}
    tables.load("second", _feeds(spark, [(3, "New", None, None, None, "2025-01-01", "c")]))
    after = {part["path"] for part in tables.parts("silver_customers")}
    assert len(before - after) == len(after - before) == 1
    assert tables.parts("silver_addresses") and all(p["run"] == 0 for p in tables.parts("silver_addresses"))


def test_new_columns_join_bronze_and_names_reach_every_table(spark, tables):
    tables.load("first", _feeds(spark, *_rows(0)))
    wider = spark.createDataFrame([(1, "5", "x")], "customer_id int, visits string, input_file_path string")
    tables.register()
    tables.load("second", {"customers": wider.withColumn("visits", F.col("visits").cast("int"))})
    tables.load("third", {"customers": wider})  # text now; the column stays a number
    database = tables.register()
    bronze = spark.table(f"{database}.bronze_customers")
    assert dict(bronze.dtypes)["visits"] == "int"
    assert bronze.where("visits = 5").count() == 2 and bronze.where("visits is null").count() == 60
    for table in deliveries.PUBLISHED:
        assert spark.table(f"{database}.{table}").count() == tables.read(table).count()
        properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {database}.{table}").collect()}
        assert properties["quality"] == deliveries.TABLES[table].layer


def test_a_small_delivery_builds_only_its_own_keys_anew(spark, monkeypatch):
    built, history = [], retail.address_history

    def build(rows):
        built.append({row[0] for row in rows.select("customer_id").collect()})
        return history(rows)
    monkeypatch.setattr(retail, "address_history", build)
    tables = RetailTables(spark, new_run_dir(spark, "t_small"), buckets=1, only=["silver_addresses"])
    for number, customers in enumerate([(1, 2, 3), (2,)]):  # made-up addresses
        tables.load(str(number), {"addresses": spark.createDataFrame(
            [(customer, "1 Elm St", "Town", None, "01234", f"2024-01-0{number + 1}", "a") for customer in customers],
            ADDRESS)})
    assert built == [{1, 2, 3}, {2}]
    found = tables.read("silver_addresses").orderBy("customer_id", "__START_AT").collect()
    assert [(row.customer_id, row["__END_AT"] is None) for row in found] == [(1, True), (2, False), (2, True), (3, True)]


def test_load_holds_no_shuffled_rows_and_packs_its_tables(spark):
    folder = spark.sparkContext.getConf().get("spark.local.dir", "/tmp")
    held = lambda: set(glob.glob(f"{folder}/blockmgr-*/*/shuffle_*.data"))
    tables = RetailTables(spark, new_run_dir(spark, "t_room"), buckets=2, only=["silver_customers"])
    feeds, before = _feeds(spark, _rows(1)[0]), held()
    tables.load("one", feeds)
    assert not held() - before
    for table in ("bronze_customers", "silver_customers_clean", "silver_customers"):
        files = tables.read(table).inputFiles()
        assert files and all(file.endswith(".zstd.parquet") for file in files)
