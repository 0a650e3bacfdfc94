import pytest

from quaylake.operators.quality import QualityRuleViolation
from quaylake.plans import gold
from tests.oracle import assert_same

CASES = [
    (gold.gold_sales_summary_job, gold.GOLD_SALES_SUMMARY_SQL),
    (gold.daily_sales_distinct_orders_job, gold.DAILY_SALES_DISTINCT_ORDERS_SQL),
    (gold.state_sales_summary_job, gold.STATE_SALES_SUMMARY_SQL),
    (gold.category_daily_revenue_job, gold.CATEGORY_DAILY_REVENUE_SQL),
    (gold.payment_method_daily_mix_job, gold.PAYMENT_METHOD_DAILY_MIX_SQL),
    (gold.order_status_counts_job, gold.ORDER_STATUS_COUNTS_SQL),
    (gold.top_customers_by_amount_job, gold.TOP_CUSTOMERS_BY_AMOUNT_SQL),
    (gold.top_items_by_revenue_job, gold.TOP_ITEMS_BY_REVENUE_SQL),
    (gold.order_value_bands_job, gold.ORDER_VALUE_BANDS_SQL),
    (gold.gold_reconciliation_job, gold.GOLD_RECONCILIATION_SQL),
]
# Jobs that publish a table check the fail rules first.
ENFORCING = {gold.gold_sales_summary_job}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_gold_matches_reference_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_gold_on_odd_rows(spark, odd, job, sql):
    # The odd tables hold rows with null keys, which break fail rules.
    if job in ENFORCING:
        with pytest.raises(QualityRuleViolation):
            job(spark, odd).collect()
    else:
        assert assert_same(job(spark, odd), odd, sql) > 0


def test_customer_summary_refuses_rows_without_keys(spark, odd):
    with pytest.raises(QualityRuleViolation):
        gold.customer_order_summary_job(spark, odd).collect()
