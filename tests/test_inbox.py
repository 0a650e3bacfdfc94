import datetime as dt

from quaylake.sources import inbox, manifest

# Made-up delivery lines for the tests, including truncated and oddly shaped lines.
LINES = [
    ("source_files/customers/customers_2024-12-28_1.json", 1,
     '{"customer_id": 1, "customer_name": "Ann", "created_date": "2024-12-28"}'),
    ("source_files/customers/customers_2024-12-28_1.json", 2, '{"customer_id": 2, "customer_na'),
    ("source_files/customers/customers_2024-12-28_1.json", 3, '  {"customer_id": null}  '),
    ("source_files/customers/customers_2024-12-28_1.json", 4, '{"customer_id": 3} trailing'),
    ("source_files/customers/customers_2024-12-28_1.json", 5, '{"Customer_ID": 4, "loyalty_tier": "gold"}'),
    ("source_files/customers/customers_2024-12-28_1.json", 6, '[1, 2]'),
    ("source_files/customers/Customers_x.JSON", 1, 'not json at all'),
    ("source_files/addresses/addresses_a b.csv", 1, 'customer_id,address_line_1,city,state,postcode,created_date\r'),
    ("source_files/addresses/addresses_a b.csv", 2, '7,"1 Main St, Apt 2",Town,,01234,2024-12-28\r'),
    ("source_files/addresses/addresses_a b.csv", 3, '8,"Say ""hi"" Rd",Town,St,9999,2024-02-30\r'),
    ("source_files/addresses/addresses_a b.csv", 4, '9,Short St,Town\r'),
    ("source_files/addresses/addresses_c.csv", 1, 'created_date,customer_id,address_line_1,country\r'),
    ("source_files/addresses/addresses_c.csv", 2, '2024-12-30,99999999999,Far Rd,Freeland\r'),
    ("source_files/orders/orders_1.json", 1,
     '{"order_id": 5, "customer_id": 1, "items": [{"item_id": 1, "price": 3, "quantity": 2, '
     '"details": {"brand": "B"}}, {"item_id": 2}]}'),
    ("source_files/orders/orders_1.json", 2, '{"order_id": 6, "items": null}'),
    ("source_files/orders/orders_1.json", 3, '{"order_id": 7, "items": []}'),
]


def lines(spark):
    return spark.createDataFrame(LINES, "file_key string, line_no int, line string")


def test_json_lines_strict_objects(spark):
    now = dt.datetime(2025, 1, 1)
    rows = inbox.ingest_json(inbox.feed_lines(lines(spark), "customers"),
                             inbox.CUSTOMER_JSON_FIELDS, now).orderBy("input_file_path").collect()
    assert len(rows) == 6
    by_text = {r["corrupt_record"]: r for r in rows if r["corrupt_record"]}
    assert set(by_text) == {'{"customer_id": 2, "customer_na', '{"customer_id": 3} trailing',
                            '[1, 2]'}
    good = [r for r in rows if r["corrupt_record"] is None]
    got = {(r["customer_id"], r["customer_name"], r["loyalty_tier"]) for r in good}
    assert got == {(1, "Ann", None), (None, None, None), (None, None, "gold")}
    assert all(r["ingestion_timestamp"] == now for r in rows)


def test_csv_bound_by_header_names(spark):
    rows = inbox.ingest_csv(inbox.feed_lines(lines(spark), "addresses"),
                            inbox.ADDRESS_CSV_TYPES, dt.datetime(2025, 1, 1)).collect()
    got = {r["customer_id"]: r for r in rows}
    assert got[7]["address_line_1"] == "1 Main St, Apt 2" and got[7]["state"] is None
    assert got[7]["postcode"] == 1234 and str(got[7]["created_date"]) == "2024-12-28"
    assert got[8]["address_line_1"] == 'Say "hi" Rd' and got[8]["created_date"] is None
    assert got[9]["state"] is None and got[9]["postcode"] is None
    assert got[99999999999]["country"] == "Freeland" and got[99999999999]["city"] is None


def test_corrupt_lines(spark):
    bad = {(r["feed"], r["file_key"], r["line_no"])
           for r in inbox.corrupt_lines(lines(spark)).collect()}
    assert bad == {("customers", "source_files/customers/customers_2024-12-28_1.json", 2),
                   ("customers", "source_files/customers/customers_2024-12-28_1.json", 4),
                   ("customers", "source_files/customers/customers_2024-12-28_1.json", 6),
                   ("addresses", "source_files/addresses/addresses_a b.csv", 4)}


def test_schema_hints_keep_nested_items(spark):
    ls = inbox.feed_lines(lines(spark), "orders")
    fields = inbox.hinted_fields(ls, {"items": inbox.ITEMS_TYPE}, inbox.ORDER_JSON_FIELDS)
    assert [n for n, _ in fields][:6] == [n for n, _ in inbox.ORDER_JSON_FIELDS]
    assert dict(fields)["order_id"] == "bigint" and dict(fields)["items"] == inbox.ITEMS_TYPE
    rows = {r["order_id"]: r for r in inbox.ingest_json(ls, fields, dt.datetime(2025, 1, 1)).collect()}
    assert rows[5]["items"][0]["details"]["brand"] == "B"
    assert rows[5]["items"][1]["details"] is None and rows[5]["items"][1]["price"] is None
    assert rows[6]["items"] is None and rows[7]["items"] == []


def test_inferred_types(spark):
    types = {(r["feed"], r["column_name"]): r["data_type"]
             for r in inbox.infer_feed_types(lines(spark)).collect()}
    assert types[("customers", "customer_id")] == "bigint"
    assert types[("customers", "loyalty_tier")] == "string"
    assert types[("addresses", "customer_id")] == "bigint"
    assert types[("addresses", "created_date")] == "string"
    assert types[("addresses", "state")] == "string"
    assert types[("orders", "items")].startswith("array<struct<details:struct<brand:string>")


def test_inferred_types_on_delivered_files(spark, sf001):
    types = {(r["feed"], r["column_name"]): r["data_type"]
             for r in inbox.infer_column_types_job(spark, sf001).collect()}
    assert types[("orders", "items")] == inbox.ITEMS_TYPE
    assert types[("addresses", "postcode")] == "int"
    assert types[("addresses", "created_date")] == "date"


def test_manifest_patterns_are_whole_key_and_case_sensitive(spark):
    listing = spark.createDataFrame([
        ("source_files/", dt.datetime(2024, 7, 1), 0),
        ("source_files/customers/customers_1.json", dt.datetime(2024, 12, 28), 10),
        ("source_files/customers/Customers_2.JSON", dt.datetime(2024, 12, 29), 10),
        ("source_files/orders/old/orders_3.json", dt.datetime(2023, 1, 1), 10),
        ("source_files/orders/orders_4.json.tmp", dt.datetime(2024, 12, 30), 10),
        ("archive_files/addresses/addresses_1.csv", dt.datetime(2024, 12, 30), 10),
    ], "object_key string, last_modified timestamp, size_bytes long")
    m = {r["object_key"]: r["feed"] for r in manifest.file_manifest(listing).collect()}
    assert m == {"source_files/customers/customers_1.json": "customers",
                 "source_files/customers/Customers_2.JSON": None,
                 "source_files/orders/old/orders_3.json": None,
                 "source_files/orders/orders_4.json.tmp": None}
    arrival = {r["feed"]: (r["matching_files"], r["arrived"])
               for r in manifest.feed_arrival_check(listing).collect()}
    assert arrival == {"customers": (1, True), "orders": (0, False), "addresses": (0, False)}
    new = {r["object_key"] for r in manifest.new_files(listing, "2024-12-28 00:00:00").collect()}
    assert new == {"source_files/customers/Customers_2.JSON",
                   "source_files/orders/orders_4.json.tmp"}
    alerts = {(r["feed"], r["reason"])
              for r in manifest.load_alerts(listing, "2024-12-28 00:00:00").collect()}
    assert alerts == {("customers", "no_new_files"), ("orders", "missing_files"),
                      ("addresses", "missing_files")}


import pytest

from tests.oracle import assert_same

MANIFEST_CASES = [
    (manifest.file_manifest_job, manifest.FILE_MANIFEST_SQL),
    (manifest.feed_arrival_check_job, manifest.FEED_ARRIVAL_CHECK_SQL),
    (manifest.new_file_filter_job, manifest.NEW_FILE_FILTER_SQL),
    (manifest.load_alerts_job, manifest.LOAD_ALERTS_SQL),
    (manifest.empty_load_guard_job, manifest.EMPTY_LOAD_GUARD_SQL),
]


@pytest.mark.parametrize("job,sql", MANIFEST_CASES, ids=[c[0].__name__ for c in MANIFEST_CASES])
@pytest.mark.parametrize("sf", ["sf001", "odd"])
def test_manifest_jobs_match_reference_sql(spark, request, sf, job, sql):
    root = request.getfixturevalue(sf)
    assert_same(job(spark, root), root, sql)


def test_load_alerts_later_cutoff_and_guard(spark, sf001):
    alerts = {(r["feed"], r["reason"])
              for r in manifest.load_alerts_job(spark, sf001, "2025-01-10 00:00:00").collect()}
    assert ("all", "nothing_copied") in alerts
    with pytest.raises(manifest.NoFilesCopied):
        manifest.empty_load_guard_job(spark, sf001, "2030-01-01 00:00:00")


def test_list_store_lists_keys_sizes_and_times(spark, tmp_path):
    import os
    root = tmp_path / "store"
    files = {"source_files/customers/customers_1.json": b'{"customer_id": 1}\n',
             "source_files/addresses/addresses_a b.csv": b"customer_id\r\n7\r\n",
             "archive_files/orders/orders_0.json": b"{}\n"}
    for key, body in files.items():
        path = root / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body)
        os.utime(path, (1735689600, 1735689600))
    rows = {r["object_key"]: r for r in manifest.list_store(spark, str(root)).collect()}
    assert set(rows) == set(files)
    for key, body in files.items():
        assert rows[key]["size_bytes"] == len(body)
        assert rows[key]["last_modified"] == dt.datetime(2025, 1, 1)
    feeds = {r["object_key"]: r["feed"]
             for r in manifest.file_manifest(manifest.list_store(spark, str(root))).collect()}
    assert feeds == {"source_files/customers/customers_1.json": "customers",
                     "source_files/addresses/addresses_a b.csv": "addresses"}


def test_read_lines_numbers_lines_per_file(spark, tmp_path):
    a = tmp_path / "addresses_1.csv"
    a.write_bytes(b"customer_id,city\r\n1,Town\r\n2,\"Far, Away\"\r\n")
    b = tmp_path / "customers_1.json"
    b.write_bytes(b'{"customer_id": 1}\n{"customer_id": 2}')
    (tmp_path / "empty.json").write_bytes(b"")
    rows = sorted((r["file_key"].rsplit("/", 1)[-1], r["line_no"], r["line"])
                  for r in inbox.read_lines(spark, str(tmp_path)).collect())
    assert rows == [("addresses_1.csv", 1, "customer_id,city\r"),
                    ("addresses_1.csv", 2, "1,Town\r"),
                    ("addresses_1.csv", 3, '2,"Far, Away"\r'),
                    ("customers_1.json", 1, '{"customer_id": 1}'),
                    ("customers_1.json", 2, '{"customer_id": 2}')]


def test_read_lines_across_many_splits(spark, tmp_path):
    body = "".join(f"line {i:04d},x\r\n" for i in range(1, 301))
    (tmp_path / "big.csv").write_text(body)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        rows = inbox.read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = sorted((r["line_no"], r["line"]) for r in rows)
    assert got == [(i, f"line {i:04d},x\r") for i in range(1, 301)]


def test_empty_first_fields_and_trailing_line_breaks(spark):
    from pyspark.sql import functions as F

    from quaylake.functions.columns import iso_date, iso_timestamp
    lines = spark.createDataFrame([(",1 High St,Town\r",), (",,",), ('"a,b",,"c""d"',)], "line string")
    assert [r.fields for r in lines.select(inbox.csv_fields(F.col("line")).alias("fields")).collect()] \
        == [[None, "1 High St", "Town"], [None, None, None], ["a,b", None, 'c"d']]
    row = spark.createDataFrame([("2024-01-02\n", "2024-01-02 03:04:05\n")], "d string, t string") \
        .select(iso_date("d").alias("d"), iso_timestamp("t").alias("t")).first()
    assert row.d is None and row.t is None
