"""Plan-shape checks: the properties the jobs rely on at scale, read from the physical plan."""

import contextlib
import io

import pytest

from quaylake.plans import analytics, audits, gold
from quaylake.plans.retail import RetailFeeds


def physical(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_summary_scans_only_needed_item_fields(spark, sf001):
    plan = physical(gold.build_customer_order_summary(RetailFeeds(spark, sf001)))
    read_schemas = [line for line in plan.splitlines()
                    if line.startswith("ReadSchema:") and "items" in line]
    assert read_schemas
    for line in read_schemas:
        assert "price:bigint" in line and "quantity:bigint" in line
        assert "name:string" not in line and "details" not in line


def test_latest_value_combines_before_the_shuffle(spark, sf001):
    plan = physical(RetailFeeds(spark, sf001).silver_customers())
    # Node details are listed bottom-up: the partial aggregate precedes the exchange.
    partial = plan.find("partial_max")
    exchange = plan.find("hashpartitioning(customer_id")
    assert partial != -1 and exchange != -1 and partial < exchange


BATCH_JOBS = [
    gold.daily_sales_distinct_orders_job, gold.state_sales_summary_job,
    gold.category_daily_revenue_job, gold.payment_method_daily_mix_job,
    gold.order_status_counts_job, gold.top_customers_by_amount_job,
    gold.top_items_by_revenue_job, gold.order_value_bands_job, gold.age_band_sales_job,
    audits.quality_rule_metrics_job, audits.rule_violation_rows_job,
    audits.rule_metrics_by_delivery_job, audits.delivery_row_counts_job,
    audits.order_dedup_latest_job, audits.repeated_order_report_job, audits.orphan_orders_job,
    audits.customers_without_orders_job, audits.customers_without_address_job,
    audits.address_at_order_time_job, audits.postcode_quality_report_job,
    audits.contact_completeness_job, audits.address_move_counts_job,
    audits.customer_change_log_job, audits.ignored_stale_changes_job,
    analytics.monthly_cohort_retention_job, analytics.repeat_purchase_intervals_job,
    analytics.customer_rfm_job, analytics.running_customer_spend_job,
    analytics.order_sessions_job, analytics.item_catalog_latest_job,
    analytics.item_price_history_job, analytics.basket_pairs_job,
    analytics.brand_color_sales_job, analytics.daily_revenue_forecast_job,
    analytics.approx_daily_customers_job, analytics.approx_price_quantiles_job,
    analytics.approx_top_items_job, analytics.sampled_order_audit_job,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_cross_products(spark, sf001, job):
    plan = physical(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
