"""Files of several deliveries reach bronze with every field under its own name."""

import gzip
import json

from quaylake.plans.deliveries import RetailTables
from quaylake.plans.load import load_landed
from quaylake.session import new_run_dir


def _write(folder, name, text):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text)


def test_new_fields_and_reordered_headers_arrive_intact(spark, tmp_path):
    # Made-up customers, orders and addresses.
    landing = tmp_path / "landing" / "operational_data"
    tables = RetailTables(spark, new_run_dir(spark, "t_landed"), buckets=2)
    _write(landing / "customers", "customers_1.json", json.dumps({"customer_id": 1, "email": "a@x"}))
    _write(landing / "orders", "orders_1.json", json.dumps(
        {"order_id": 5, "customer_id": 1, "items": [{"item_id": 3, "quantity": 2}]})
        + '\n\n{"order_id": 6, "customer_id": 1, "items": [{"item_id"')
    _write(landing / "addresses", "addresses_1.csv",
           "customer_id,address_line_1,city,created_date\n1,\"1 High St, Flat 2\",Town,2024-01-01\n")
    assert load_landed(tables, str(tmp_path)) == [0]
    _write(landing / "customers", "customers_2.json",
           json.dumps({"vip": {"since": 2020}, "customer_id": 2, "email": "b@x", "visits": 7}))
    _write(landing / "addresses", "addresses_2 copy.csv",
           "created_date,floor,city,customer_id\n2024-02-02,3,Village,2\n,,,3\n")
    assert load_landed(tables, str(tmp_path)) == [1]
    assert load_landed(tables, str(tmp_path)) == []

    customers = {r.customer_id: r for r in tables.read("bronze_customers").collect()}
    assert customers[1].email == "a@x" and customers[1].vip is None and customers[1].visits is None
    assert customers[2].email == "b@x" and customers[2].vip.since == 2020 and customers[2].visits == 7
    assert customers[2].input_file_path == "landing/operational_data/customers/customers_2.json"
    # A line that breaks off is no order, even where its id can be read.
    orders = {r.order_id: r for r in tables.read("bronze_orders").collect()}
    assert set(orders) == {5, None} and orders[5]["items"][0].item_id == 3
    assert orders[None].corrupt_record.startswith('{"order_id": 6')
    addresses = {r.customer_id: r for r in tables.read("bronze_addresses").collect()}
    assert len(addresses) == 3 and tables.read("bronze_addresses").count() == 3
    assert (addresses[1].address_line_1, addresses[1].city) == ("1 High St, Flat 2", "Town")
    assert (addresses[2].created_date, addresses[2].city) == ("2024-02-02", "Village")
    assert addresses[2].floor == "3" and addresses[1].floor is None and addresses[3].city is None


def test_compressed_files_are_loaded(spark, tmp_path):
    # Made-up customers, in a file of two gzip members.
    folder = tmp_path / "landing" / "operational_data" / "customers"
    folder.mkdir(parents=True)
    (folder / "customers_1.json.gz").write_bytes(b"".join(
        gzip.compress(json.dumps({"customer_id": number}).encode() + b"\n") for number in (1, 2)))
    tables = RetailTables(spark, new_run_dir(spark, "t_compressed"), buckets=2)
    assert load_landed(tables, str(tmp_path)) == [0]
    assert {row.customer_id for row in tables.read("bronze_customers").collect()} == {1, 2}
