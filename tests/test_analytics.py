import math

import pytest
from pyspark.sql import functions as F

from quaylake.plans import analytics
from quaylake.plans.retail import SILVER_CTES_SQL
from tests.oracle import assert_same, duck

CASES = [
    (analytics.monthly_cohort_retention_job, analytics.MONTHLY_COHORT_RETENTION_SQL),
    (analytics.repeat_purchase_intervals_job, analytics.REPEAT_PURCHASE_INTERVALS_SQL),
    (analytics.customer_rfm_job, analytics.CUSTOMER_RFM_SQL),
    (analytics.running_customer_spend_job, analytics.RUNNING_CUSTOMER_SPEND_SQL),
    (analytics.order_sessions_job, analytics.ORDER_SESSIONS_SQL),
    (analytics.item_catalog_latest_job, analytics.ITEM_CATALOG_LATEST_SQL),
    (analytics.item_price_history_job, analytics.ITEM_PRICE_HISTORY_SQL),
    (analytics.basket_pairs_job, analytics.BASKET_PAIRS_SQL),
    (analytics.brand_color_sales_job, analytics.BRAND_COLOR_SALES_SQL),
    (analytics.daily_revenue_forecast_job, analytics.DAILY_REVENUE_FORECAST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf001", "odd"])
def test_analytics_match_reference_sql(spark, request, sf, job, sql):
    root = request.getfixturevalue(sf)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("sf", ["sf001", "odd"])
def test_approx_daily_customers_within_error(spark, request, sf):
    root = request.getfixturevalue(sf)
    got = {r["order_date"]: r for r in analytics.approx_daily_customers_job(spark, root).collect()}
    want = duck(root, SILVER_CTES_SQL + """
        SELECT CAST(order_timestamp AS DATE) AS d, count(*) AS n_lines,
               count(DISTINCT customer_id) AS n FROM lines
        WHERE order_timestamp IS NOT NULL GROUP BY 1""")
    assert len(got) == len(want)
    for _, w in want.iterrows():
        g = got[w["d"].date()]
        assert g["exact_lines"] == w["n_lines"]
        assert abs(g["estimated_customers"] - w["n"]) <= max(0.05 * w["n"], 2)


@pytest.mark.parametrize("sf", ["sf001", "odd"])
def test_approx_price_quantiles_within_rank_error(spark, request, sf):
    root = request.getfixturevalue(sf)
    got = analytics.approx_price_quantiles_job(spark, root).collect()
    prices = duck(root, SILVER_CTES_SQL + """
        SELECT item_category, list_sort(list(item_price)) AS p FROM lines
        WHERE item_price IS NOT NULL GROUP BY 1""")
    by_cat = {r["item_category"]: list(r["p"]) for _, r in prices.iterrows()}
    assert len(got) == len(by_cat)
    for r in got:
        p = by_cat[r["item_category"]]
        n = len(p)
        assert r["lines"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            positions = [i + 1 for i, x in enumerate(p) if x == v]
            assert positions and min(abs(i - target) for i in positions) <= slack


@pytest.mark.parametrize("sf", ["sf001", "odd"])
def test_approx_top_items_bounds(spark, request, sf):
    root = request.getfixturevalue(sf)
    got = analytics.approx_top_items_job(spark, root).collect()
    counts = duck(root, SILVER_CTES_SQL + """
        SELECT item_id, count(*) AS c FROM lines WHERE item_id IS NOT NULL GROUP BY 1""")
    c = dict(zip(counts["item_id"], counts["c"]))
    c20 = sorted(c.values(), reverse=True)[19]
    assert [r["rank"] for r in got] == list(range(1, 21))
    ids = {r["item_id"] for r in got}
    assert all(c[i] >= 0.99 * c20 for i in ids)
    assert all(i in ids for i, n in c.items() if n > 1.01 * c20)
    assert all(abs(r["estimated_lines"] - c[r["item_id"]]) <= 0.01 * c[r["item_id"]] for r in got)


def test_sampled_order_audit_is_reproducible_and_sized(spark, sf001):
    a = analytics.sampled_order_audit_job(spark, sf001)
    b = analytics.sampled_order_audit_job(spark, sf001).repartition(3)
    assert sorted(a.collect()) == sorted(b.collect())
    n = analytics.RetailFeeds(spark, sf001).latest_orders().count()
    p = 0.01
    k = a.count()
    assert abs(k - n * p) <= 4 * math.sqrt(n * p * (1 - p))
    assert a.select("order_id").distinct().count() == k
    # The same bound holds on a subset fixed before sampling: the busiest buyer's orders.
    orders = analytics.RetailFeeds(spark, sf001).latest_orders()
    top = orders.groupBy("customer_id").count().orderBy(F.desc("count")).first()
    n_top = top["count"]
    k_top = a.where(F.col("customer_id") == top["customer_id"]).count()
    assert abs(k_top - n_top * p) <= 4 * math.sqrt(n_top * p * (1 - p))


def test_sessions_split_at_exactly_the_gap(spark):
    rows = [(1, 1, "2024-01-01 23:50:00"), (2, 1, "2024-01-02 00:10:00"),
            (3, 1, "2024-01-02 00:40:00"), (4, 1, "2024-01-02 01:09:59"),
            (5, 2, "2024-01-01 00:00:00"), (6, 2, "2024-01-01 00:00:00")]
    df = (spark.createDataFrame(rows, "order_id long, customer_id long, ts string")
          .select("order_id", "customer_id", F.col("ts").cast("timestamp").alias("order_timestamp")))
    got = sorted((r["customer_id"], str(r["session_start"]), str(r["session_end"]), r["orders"])
                 for r in analytics.order_sessions(df).collect())
    assert got == [(1, "2024-01-01 23:50:00", "2024-01-02 00:40:00", 2),
                   (1, "2024-01-02 00:40:00", "2024-01-02 01:39:59", 2),
                   (2, "2024-01-01 00:00:00", "2024-01-01 00:30:00", 2)]
