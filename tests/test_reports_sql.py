"""Reports and feed checks equal their reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from ledgerloom import jobs
from ledgerloom.plans import reference_sql as ref

from .helpers import assert_same_rows, duckdb_rows, spark_rows

REPORTS = [
    "hourly_sales_profile",
    "product_line_share_by_branch",
    "sales_rollup_city_branch",
    "rating_by_branch",
    "daily_sales_by_branch",
    "monthly_sales_by_product_line",
    "weekly_sales_iso",
    "payment_mix_by_city",
    "customer_segment_spend",
    "invoice_baskets",
    "top_products_by_line",
    "holiday_vs_workday_sales",
    "branch_running_totals",
    "branch_monthly_rank",
    "price_points_by_line",
    "reject_rate_by_branch",
    "reject_reason_counts",
    "load_reconciliation",
]

CHECKS = [
    "required_value_check",
    "repeated_line_keys",
    "branch_city_conflicts",
    "orphan_feed_lines",
    "feed_field_overflow",
    "feed_row_count_mismatch",
    "duplicate_feed_lines",
    "distinct_landed_lines",
    "feed_field_profile",
    "tax_rate_deviations",
    "register_total_mismatches",
    "late_sale_lines",
    "delivery_lateness",
    "quarantine_by_file",
    "holiday_list_check",
    "quarantine_trend_by_register",
]


def _case(name):
    return getattr(jobs, name), getattr(ref, name.upper() + "_SQL")


@pytest.mark.parametrize("name", REPORTS + CHECKS)
def test_small_tables(spark, small_dir, name):
    job, sql = _case(name)
    assert_same_rows(spark_rows(job(spark, small_dir)), duckdb_rows(small_dir, sql))


@pytest.mark.parametrize("name", CHECKS)
def test_odd_tables(spark, odd_dir, name):
    job, sql = _case(name)
    assert_same_rows(spark_rows(job(spark, odd_dir)), duckdb_rows(odd_dir, sql))
