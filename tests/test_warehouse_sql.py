"""Every warehouse table equals its reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from ledgerloom import jobs
from ledgerloom.plans import reference_sql as ref

from .helpers import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    ("typed_feed", jobs.typed_feed, ref.TYPED_FEED_SQL),
    ("quarantined_rows", jobs.quarantined_rows, ref.QUARANTINED_ROWS_SQL),
    ("accepted_sales", jobs.accepted_sales, ref.ACCEPTED_SALES_SQL),
    ("nds_city", jobs.nds_city, ref.NDS_CITY_SQL),
    ("nds_gender", jobs.nds_gender, ref.NDS_GENDER_SQL),
    ("nds_customertype", jobs.nds_customertype, ref.NDS_CUSTOMERTYPE_SQL),
    ("nds_productline", jobs.nds_productline, ref.NDS_PRODUCTLINE_SQL),
    ("nds_paymenttype", jobs.nds_paymenttype, ref.NDS_PAYMENTTYPE_SQL),
    ("nds_branch", jobs.nds_branch, ref.NDS_BRANCH_SQL),
    ("nds_product", jobs.nds_product, ref.NDS_PRODUCT_SQL),
    ("nds_customer", jobs.nds_customer, ref.NDS_CUSTOMER_SQL),
    ("nds_order", jobs.nds_order, ref.NDS_ORDER_SQL),
    ("build_calendar", jobs.build_calendar, ref.BUILD_CALENDAR_SQL),
    ("dim_branch", jobs.dim_branch, ref.DIM_BRANCH_SQL),
    ("dim_customer", jobs.dim_customer, ref.DIM_CUSTOMER_SQL),
    ("dim_product", jobs.dim_product, ref.DIM_PRODUCT_SQL),
    ("dim_paymenttype", jobs.dim_paymenttype, ref.DIM_PAYMENTTYPE_SQL),
    ("rejected_customer", jobs.rejected_customer, ref.REJECTED_CUSTOMER_SQL),
    ("rejected_product", jobs.rejected_product, ref.REJECTED_PRODUCT_SQL),
    ("fact_order", jobs.fact_order, ref.FACT_ORDER_SQL),
    ("rejected_order", jobs.rejected_order, ref.REJECTED_ORDER_SQL),
    ("sales_star_view", jobs.sales_star_view, ref.SALES_STAR_VIEW_SQL),
    ("denormalize_nds", jobs.denormalize_nds, ref.DENORMALIZE_NDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_small_tables(spark, small_dir, name, job, sql):
    assert_same_rows(spark_rows(job(spark, small_dir)), duckdb_rows(small_dir, sql))


ODD_CASES = [c for c in CASES if c[0] in {"quarantined_rows", "nds_product", "nds_order", "fact_order", "rejected_order"}]


@pytest.mark.parametrize("name,job,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_odd_tables(spark, odd_dir, name, job, sql):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duckdb_rows(odd_dir, sql))
