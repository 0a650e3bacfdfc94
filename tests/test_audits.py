import pytest

from quaylake.plans import audits
from tests.oracle import assert_same

CASES = [
    (audits.quality_rule_metrics_job, audits.QUALITY_RULE_METRICS_SQL),
    (audits.rule_violation_rows_job, audits.RULE_VIOLATION_ROWS_SQL),
    (audits.rule_metrics_by_delivery_job, audits.RULE_METRICS_BY_DELIVERY_SQL),
    (audits.delivery_row_counts_job, audits.DELIVERY_ROW_COUNTS_SQL),
    (audits.order_dedup_latest_job, audits.ORDER_DEDUP_LATEST_SQL),
    (audits.repeated_order_report_job, audits.REPEATED_ORDER_REPORT_SQL),
    (audits.orphan_orders_job, audits.ORPHAN_ORDERS_SQL),
    (audits.customers_without_orders_job, audits.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (audits.customers_without_address_job, audits.CUSTOMERS_WITHOUT_ADDRESS_SQL),
    (audits.address_at_order_time_job, audits.ADDRESS_AT_ORDER_TIME_SQL),
    (audits.postcode_quality_report_job, audits.POSTCODE_QUALITY_REPORT_SQL),
    (audits.contact_completeness_job, audits.CONTACT_COMPLETENESS_SQL),
    (audits.address_move_counts_job, audits.ADDRESS_MOVE_COUNTS_SQL),
    (audits.customer_change_log_job, audits.CUSTOMER_CHANGE_LOG_SQL),
    (audits.ignored_stale_changes_job, audits.IGNORED_STALE_CHANGES_SQL),
    (audits.current_addresses_job, audits.CURRENT_ADDRESSES_SQL),
    (audits.customer_history_scd2_job, audits.CUSTOMER_HISTORY_SCD2_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf001", "odd"])
def test_audits_match_reference_sql(spark, request, sf, job, sql):
    root = request.getfixturevalue(sf)
    assert_same(job(spark, root), root, sql)
