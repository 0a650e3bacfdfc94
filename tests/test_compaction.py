"""Compaction of appended tables while streams follow them."""

import os

import pytest
from pyspark.sql import functions as F

from quaylake.operators.quality import QualityRuleViolation
from quaylake.plans import compaction
from quaylake.plans.deliveries import RetailTables
from quaylake.session import new_run_dir
from quaylake.sources.tables import read_table
from tests.test_deliveries import _assert_equal_to_batch, _content, _feeds, _rows

ORDERS = "silver_orders_clean"


def _count_files(tables, name):
    return sum(map(len, tables.file_sizes(tables.parts(name)).values()))


def test_streams_and_loads_go_on_after_a_compaction(spark):
    tables = RetailTables(spark, new_run_dir(spark, "t_compact"), buckets=3)
    made = [_rows(number, seed=9) for number in range(4)]
    received = {"early": {}, "late": {}}

    def follow(reader):
        tables.follow(ORDERS, reader, lambda rows, batch: received[reader].update({batch: _content(rows)}))

    tables.load("0", _feeds(spark, *made[0]))
    follow("early")
    tables.load("1", _feeds(spark, *made[1]))
    tables.load("2", _feeds(spark, *made[2]))
    snapshot, before = tables.read(ORDERS), _count_files(tables, ORDERS)
    old = [part["path"] for part in tables.parts(ORDERS)]
    assert tables.compact([ORDERS, "bronze_customers"]) == 3
    assert _count_files(tables, ORDERS) == 1 < before
    assert _content(snapshot) == _content(tables.read(ORDERS))
    assert tables.compact([ORDERS]) is None

    # The stream has passed the first run only, so the files of the others have to stay for it.
    tables.remove_replaced()
    exists = [os.path.exists(path.removeprefix("file://")) for path in old]
    assert exists == [False, True, True]
    follow("early")
    follow("late")
    tables.remove_replaced()
    assert not any(os.path.exists(path.removeprefix("file://")) for path in old)

    reopened = RetailTables(spark, tables.root, buckets=3)
    reopened.load("3", _feeds(spark, *made[3]))
    tables = reopened
    follow("early")
    follow("late")
    for batches in received.values():
        assert sorted(sum(batches.values(), [])) == _content(tables.read(ORDERS))
    _assert_equal_to_batch(tables, _feeds(spark, *[sum((rows[kind] for rows in made), []) for kind in range(3)]))


def test_rows_to_recover_survive_a_compaction(spark):
    tables = RetailTables(spark, new_run_dir(spark, "t_compact"), buckets=3)
    made = [_rows(number, seed=4) for number in range(3)]
    bad = [(None, 1, None, None, None, "done", "o1")]
    tables.load("0", _feeds(spark, *made[0]))
    tables.load("1", _feeds(spark, *made[1][:2], made[1][2] + bad))
    tables.load("2", _feeds(spark, *made[2]))
    tables.compact(["bronze_orders", ORDERS])
    tables.recover()
    _assert_equal_to_batch(tables, _feeds(spark, *[sum((rows[kind] for rows in made), []) for kind in range(3)]))


def test_files_come_near_the_target_size(spark):
    tables = RetailTables(spark, new_run_dir(spark, "t_compact"), only=["bronze_addresses"])
    for number in range(3):
        tables.load(str(number), {"addresses": _feeds(spark, addresses=_rows(number, count=4000)[1])["addresses"]})
    before = _count_files(tables, "bronze_addresses")
    tables.compact(["bronze_addresses"], target_bytes=8_000)
    sizes = sum(tables.file_sizes(tables.parts("bronze_addresses")).values(), [])
    assert 1 < len(sizes) <= before and sum(size < 4_000 for size in sizes) <= 1
    assert tables.read("bronze_addresses").count() == 12_000


def test_loading_a_delivery_reads_no_history(spark, monkeypatch):
    tables = RetailTables(spark, new_run_dir(spark, "t_compact"), only=[ORDERS])
    monkeypatch.setattr(tables, "ledger", lambda: pytest.fail("the ledger grows with every delivery"))
    sound, broken = _rows(0, seed=4)[2], [(None, 1, None, None, None, "done", "o1")]
    landed = {"orders": _feeds(spark, orders=sound)["orders"].withColumn("_delivery", F.lit("0")).unionByName(
        _feeds(spark, orders=broken)["orders"].withColumn("_delivery", F.lit("1")))}
    compaction._load(tables, landed, "0")
    with pytest.raises(QualityRuleViolation) as violation:
        compaction._load(tables, landed, "1")
    assert violation.value.table == ORDERS and violation.value.counts == {"valid_order_id": 1}


def test_clean_tables_of_the_feeds(spark, sf001):
    found = {row.table_name: row for row in compaction.table_compaction_job(spark, sf001).collect()}
    kept = {"silver_customers_clean": ("customer_feed", "customer_name is not null"),
            "silver_addresses_clean": ("address_feed", "address_line_1 is not null"),
            ORDERS: ("order_feed", "true")}
    assert set(found) == set(kept)
    for table, (feed, sound) in kept.items():
        row, rows = found[table], read_table(spark, sf001, feed)
        assert row.table_rows == row.stream_rows == rows.where(sound).count()
        assert row.deliveries == rows.select(F.regexp_extract("source_file", r"\d{4}-\d\d-\d\d", 0)).distinct().count()
        assert row.files_after == 1 <= row.files_before
