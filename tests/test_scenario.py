"""A two-delivery scenario built by hand, checking the published summary figures."""

import pytest

from quaylake.plans import gold

# Made-up customers, addresses and orders for the test, delivered on two days.
CUSTOMERS = [
    (1002, "Dana", "1985-03-02", "+1 5550001002", None, "2024-10-01", "customers_day1.json"),
    (1002, "Dana", "1985-03-02", "+1 5550001002", "dana@x.com", "2025-01-14", "customers_day2.json"),
    (1003, "Eli", "1990-07-09", "+1 5550001003", "eli@x.com", "2024-10-01", "customers_day1.json"),
    (1004, "Fay", "1979-11-30", "+1 5550001004", "fay@x.com", "2024-10-01", "customers_day1.json"),
    (1008, None, "1991-01-01", "+1 5550001008", "gus@x.com", "2024-10-01", "customers_day1.json"),
]
ADDRESSES = [
    (1002, "1 Elm St", "Town", "North", "01234", "2024-10-01", "addresses_day1.csv"),
    (1003, "2 Oak St", "Town", "North", "02345", "2024-10-01", "addresses_day1.csv"),
    (1003, "9 New Rd", "City", "South", "03456", "2025-01-14", "addresses_day2.csv"),
    (1004, "3 Ash St", "Town", None, "4567", "2024-10-01", "addresses_day1.csv"),
]
ITEM = "struct<category:string,details:struct<brand:string,color:string>,item_id:bigint," \
       "name:string,price:bigint,quantity:bigint>"


def item(item_id, price, quantity):
    return ("Audio", None, item_id, f"Item {item_id}", price, quantity)


ORDERS = [
    (3, 1002, "2024-10-13 10:00:00", "Credit Card", [item(30, 299, 3)], "Shipped",
     "orders_day1.json"),
    (7, 1003, "2024-10-25 09:00:00", "PayPal", [item(70, 699, 1), item(71, 799, 1)],
     "Completed", "orders_day1.json"),
    (11, 1004, "2024-10-25 18:30:00", "Bank Transfer", [item(110, 199, 1)], "Pending",
     "orders_day1.json"),
    (12, 1008, "2024-10-26 11:00:00", "Unknown", [item(120, 398, 1)], "Cancelled",
     "orders_day1.json"),
]


@pytest.fixture()
def scenario(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame(CUSTOMERS, "customer_id long, customer_name string, "
                          "date_of_birth string, telephone string, email string, "
                          "created_date string, source_file string") \
        .write.parquet(f"{root}/customer_feed.parquet")
    spark.createDataFrame(ADDRESSES, "customer_id long, address_line_1 string, city string, "
                          "state string, postcode string, created_date string, "
                          "source_file string").write.parquet(f"{root}/address_feed.parquet")
    spark.createDataFrame(ORDERS, f"order_id long, customer_id long, order_timestamp string, "
                          f"payment_method string, items array<{ITEM}>, order_status string, "
                          f"source_file string").write.parquet(f"{root}/order_feed.parquet")
    return root


def test_customer_summary_after_two_deliveries(spark, scenario):
    rows = {r["customer_id"]: r for r in gold.customer_order_summary_job(spark, scenario).collect()}
    # The nameless customer is dropped, so their order drops out of the summary.
    assert set(rows) == {1002, 1003, 1004}
    dana = rows[1002]
    assert dana["email"] == "dana@x.com"
    assert (dana["total_orders"], dana["total_items_ordered"], dana["total_order_amount"]) == \
        (1, 3, 897)
    assert dana["customer_lifetime_days"] == 0 and dana["postcode"] == "01234"
    assert rows[1003]["address_line_1"] == "9 New Rd"
    assert rows[1003]["avg_order_value"] == 1498.0


def test_daily_summary_counts_lines(spark, scenario):
    days = {str(r["order_date"]): r for r in gold.gold_sales_summary_job(spark, scenario).collect()}
    day = days["2024-10-25"]
    assert (day["total_orders"], day["total_revenue"], day["total_customers"]) == (3, 1697, 2)
    assert day["average_order_value"] == pytest.approx(565.6666666, rel=1e-9)
    # Orders of customers missing from the customer table still count in the daily summary.
    assert days["2024-10-26"]["total_revenue"] == 398


def test_age_bands_of_the_summary(spark, scenario):
    bands = {r["band"]: r for r in gold.age_band_sales_job(spark, scenario).collect()}
    # On 2025-01-01 the customers are 39, 34 and 45 years old.
    assert {band: (r["customers"], r["orders"], r["amount"]) for band, r in bands.items()} == {
        "35_44": (1, 1, 897), "25_34": (1, 1, 1498), "45_54": (1, 1, 199)}
