"""Runnable jobs over a folder of landed tables.

Each public function takes a session and the folder holding
``sales_feed.parquet``, ``feed_files.parquet`` and ``holiday_list.parquet``
and returns a DataFrame.  They wire the readers to the table builders in
``ledgerloom.plans`` with the warehouse's standard parameters (calendar
2019-01-01 to 2019-03-30, star load as of 2019-03-30 00:00).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_key

from ledgerloom.plans import calendar as cal
from ledgerloom.plans import checks
from ledgerloom.plans import corrections
from ledgerloom.plans import daily_star
from ledgerloom.plans import forecast
from ledgerloom.plans import incremental
from ledgerloom.plans import loads
from ledgerloom.plans import maintenance
from ledgerloom.plans import merging
from ledgerloom.plans import normalized as nds
from ledgerloom.plans import reports
from ledgerloom.plans import star
from ledgerloom.plans import tracing
from ledgerloom.sources.feed import (
    read_feed_files,
    read_holiday_list,
    read_sales_feed,
    table_path,
)
from ledgerloom.session import work_path
from ledgerloom.schemas import ACCEPTED_COLUMNS, NDS_WRITE_ORDER
from ledgerloom.sources import jdbc
from ledgerloom.sources.catalog import TableCatalog
from ledgerloom.sources.csv import read_text_csv, write_csv_if_any
from ledgerloom.sources.tables import materialize, write_partitioned
from ledgerloom.streaming import ingest

# ---------------------------------------------------------------- inputs


def sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed lines, bound by position to the declared 19 text fields."""
    return read_sales_feed(spark, table_path(data_dir, "sales_feed"))


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery log: one row per landed export file delivery."""
    return read_feed_files(spark, table_path(data_dir, "feed_files"))


def holiday_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hand-kept list of public holidays (yyyyMMdd keys)."""
    return read_holiday_list(spark, table_path(data_dir, "holiday_list"))


def screened_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed rows with ``dt`` and their quarantine reason (NULL if accepted)."""
    return nds.screen(nds.typed_feed(sales_feed(spark, data_dir)))


# What the store and the star never read of an accepted sale.
UNREAD = ["load_file", "line_no", "date", "time"]


def stored_screened_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screened feed written once to the shared folder and read back.

    The quarantine, the value domains and the order numbering all read it,
    so the text is typed only once.  Only quarantined rows keep their place in the feed.
    """
    return materialize(nds.sale_columns_only(screened_feed(spark, data_dir), UNREAD), "screened-feed")


def observed_screened_feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """The stored screened feed and its quarantined-row count, taken in the same pass."""
    observation = Observation("quarantine")
    counted = nds.count_quarantined(screened_feed(spark, data_dir), observation)
    stored = materialize(nds.sale_columns_only(counted, UNREAD), "screened-feed")
    return stored, int(observation.get["quarantined"])


# ---------------------------------------------------------------- job 1: feed -> NDS


def typed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with declared field types; unreadable fields are NULL."""
    return nds.typed_feed(sales_feed(spark, data_dir))


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with a missing field or an invalid sale time, with the reason."""
    return nds.quarantined_rows(screened_feed(spark, data_dir))


def accepted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean typed sales with their wall-clock sale time ``dt``."""
    return nds.accepted_sales(screened_feed(spark, data_dir))


def normalized_store(spark: SparkSession, data_dir: str, *, stored_input: bool = True):
    """The normalized store of the feed in ``data_dir`` (order table built lazily)."""
    screened = stored_screened_feed(spark, data_dir) if stored_input else screened_feed(spark, data_dir)
    return nds.build_normalized_store(nds.accepted_sales(screened))


def _lookup_store(spark: SparkSession, data_dir: str):
    # Lookups and entities need only the value domains: one pass, no stored copy.
    return normalized_store(spark, data_dir, stored_input=False)


def nds_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cities with dense ids in code-point order."""
    return _lookup_store(spark, data_dir).city


def nds_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct gender labels with dense ids in code-point order."""
    return _lookup_store(spark, data_dir).gender


def nds_customertype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer types with dense ids in code-point order."""
    return _lookup_store(spark, data_dir).customertype


def nds_productline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product lines with dense ids in code-point order."""
    return _lookup_store(spark, data_dir).productline


def nds_paymenttype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payment methods with dense ids in code-point order."""
    return _lookup_store(spark, data_dir).paymenttype


def nds_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (branch, city) pairs with dense ids and the city's id."""
    return _lookup_store(spark, data_dir).branch


def nds_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (product line, unit price) pairs with dense ids and the line's id."""
    return _lookup_store(spark, data_dir).product


def nds_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (type, gender, rating) profiles with dense ids and lookup ids."""
    return _lookup_store(spark, data_dir).customer


def nds_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """One numbered row per accepted sale with its four foreign keys."""
    return normalized_store(spark, data_dir).order


def denormalize_nds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat sales rebuilt from the normalized store."""
    store = normalized_store(spark, data_dir)
    return nds.denormalize(store.tables(), store.sizes)


# ---------------------------------------------------------------- calendar and job 2


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter's date dimension with the landed holiday list."""
    return cal.build_calendar(
        spark, cal.DEFAULT_START, cal.DEFAULT_END, holiday_list(spark, data_dir)
    )


def star_dimensions(spark: SparkSession, data_dir: str, store=None) -> star.StarDimensions:
    """Dimensions of the feed's normalized store (dense ids: no ranking needed)."""
    store = store or normalized_store(spark, data_dir)
    return star.dense_dimensions(
        store, build_calendar(spark, data_dir), cal.calendar_days(cal.DEFAULT_START, cal.DEFAULT_END)
    )


def tagged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with keys, measures, labels and reject reasons (no order id needed)."""
    store = normalized_store(spark, data_dir)
    dims = star_dimensions(spark, data_dir, store)
    return star.tag_orders(store.sales, dims, star.DEFAULT_AS_OF)


def _dims_only(spark: SparkSession, data_dir: str) -> star.StarDimensions:
    return star_dimensions(spark, data_dir, _lookup_store(spark, data_dir))


def dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch dimension: each branch with its city name."""
    return _dims_only(spark, data_dir).branch


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: profiles with labels whose rating lies from 1 to 10."""
    return _dims_only(spark, data_dir).customer


def rejected_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles whose rating lies outside 1 to 10, with the reason."""
    return star.rejected_customer(_dims_only(spark, data_dir).customer_profiles)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: products with a positive unit price and their line."""
    return _dims_only(spark, data_dir).product


def rejected_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products priced zero or below, with the reason."""
    return star.rejected_product(_dims_only(spark, data_dir).product_profiles)


def dim_paymenttype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment-type dimension."""
    return _dims_only(spark, data_dir).paymenttype


def fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders with their five dimension keys and exact measures."""
    return star.fact_order(tagged_orders(spark, data_dir))


def rejected_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that break a sale rule or miss a dimension, with every reason."""
    return star.rejected_order(tagged_orders(spark, data_dir))


def sales_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with branch, customer, product, payment and calendar labels."""
    return star.sales_star_view(tagged_orders(spark, data_dir))


# ---------------------------------------------------------------- reports


def _star(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_star_view(spark, data_dir)


def hourly_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue by ISO weekday and hour of day."""
    return reports.hourly_sales_profile(_star(spark, data_dir))


def product_line_share_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product line's share of its branch's revenue."""
    return reports.product_line_share_by_branch(_star(spark, data_dir))


def sales_rollup_city_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per branch, per city and in total, in one result."""
    return reports.sales_rollup_city_branch(_star(spark, data_dir))


def rating_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, lowest and highest visit rating per branch."""
    return reports.rating_by_branch(_star(spark, data_dir))


def approx_distinct_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct receipts per month and branch."""
    return reports.approx_distinct_invoices(_star(spark, data_dir))


def approx_line_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line total per branch."""
    return reports.approx_line_total_quantiles(_star(spark, data_dir))


def approx_heavy_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches holding at least 5% of all fact lines, with their line counts."""
    return reports.approx_heavy_branches(_star(spark, data_dir))


def daily_sales_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and money per branch and day."""
    return reports.daily_sales_by_branch(_star(spark, data_dir))


def monthly_sales_by_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and units per product line."""
    return reports.monthly_sales_by_product_line(_star(spark, data_dir))


def weekly_sales_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts, lines and revenue per ISO week."""
    return reports.weekly_sales_iso(_star(spark, data_dir))


def payment_mix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per payment type and its share of the city's revenue."""
    return reports.payment_mix_by_city(_star(spark, data_dir))


def customer_segment_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts, lines, revenue and average line value per customer segment."""
    return reports.customer_segment_spend(_star(spark, data_dir))


def invoice_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts rebuilt from fact lines: lines, units, amounts, first time, branches."""
    return reports.invoice_baskets(_star(spark, data_dir))


def top_products_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling price points of each product line."""
    store = normalized_store(spark, data_dir)
    dims = star_dimensions(spark, data_dir, store)
    fact = star.fact_order(star.tag_orders(store.sales, dims, star.DEFAULT_AS_OF))
    return reports.top_products_by_line(fact, dims.product)


def holiday_vs_workday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily revenue on holidays, work days and weekends."""
    return reports.holiday_vs_workday_sales(build_calendar(spark, data_dir), _star(spark, data_dir))


def branch_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue of each branch over the quarter, day by day."""
    return reports.branch_running_totals(daily_sales_by_branch(spark, data_dir))


def branch_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches ranked by revenue within each month."""
    return reports.branch_monthly_rank(_star(spark, data_dir))


def price_points_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of price points and price range of each product line."""
    return reports.price_points_by_line(dim_product(spark, data_dir))


def reject_rate_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each branch's orders that the star load rejects."""
    store = normalized_store(spark, data_dir)
    dims = star_dimensions(spark, data_dir, store)
    tagged = star.tag_orders(store.order_rows, dims, star.DEFAULT_AS_OF)
    return reports.reject_rate_by_branch(tagged, store.branch)


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows set aside per stage and reason."""
    screened = stored_screened_feed(spark, data_dir)
    store = nds.build_normalized_store(nds.accepted_sales(screened))
    dims = star_dimensions(spark, data_dir, store)
    tagged = star.tag_orders(store.order_rows, dims, star.DEFAULT_AS_OF)
    return reports.reject_reason_counts(
        {
            "quarantine": nds.quarantined_rows(screened),
            "customer": star.rejected_customer(dims.customer_profiles),
            "product": star.rejected_product(dims.product_profiles),
            "order": star.rejected_order(tagged),
        }
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts across the load and whether they balance."""
    screened = stored_screened_feed(spark, data_dir)
    store = nds.build_normalized_store(nds.accepted_sales(screened))
    dims = star_dimensions(spark, data_dir, store)
    tagged = star.tag_orders(store.order_rows, dims, star.DEFAULT_AS_OF)
    return reports.load_reconciliation(
        {
            "feed_rows": screened,
            "quarantined": nds.quarantined_rows(screened),
            "orders": store.order_rows,
            "facts": star.fact_order(tagged),
            "rejected_orders": star.rejected_order(tagged),
        }
    )


# ---------------------------------------------------------------- feed checks


def required_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every required field missing in the typed feed, per line and field."""
    return checks.required_value_check(typed_feed(spark, data_dir))


def repeated_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """File-and-line positions landed more than once."""
    return checks.repeated_line_keys(sales_feed(spark, data_dir))


def branch_city_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches that accepted sales place in more than one city."""
    return checks.branch_city_conflicts(accepted_sales(spark, data_dir))


def orphan_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines whose file has no recorded delivery."""
    return checks.orphan_feed_lines(sales_feed(spark, data_dir), feed_files(spark, data_dir))


def feed_field_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field texts that fail their declared type, and labels over 250 characters."""
    return checks.feed_field_overflow(sales_feed(spark, data_dir))


def feed_row_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose declared line count is missing or wrong."""
    return checks.feed_row_count_mismatch(feed_files(spark, data_dir), sales_feed(spark, data_dir))


def duplicate_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeating an earlier line's fields within the same file."""
    return checks.duplicate_feed_lines(sales_feed(spark, data_dir))


def distinct_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed with each file line once."""
    return checks.distinct_landed_lines(sales_feed(spark, data_dir))


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing values, distinct values and longest text per feed column."""
    return checks.feed_field_profile(sales_feed(spark, data_dir))


def tax_rate_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sales whose tax is not 5% of price times quantity."""
    return checks.tax_rate_deviations(accepted_sales(spark, data_dir))


def register_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sales whose register total differs from price x quantity + tax."""
    typed = nds.typed_feed(sales_feed(spark, data_dir), carry={"register_total_text": "total"})
    return checks.register_total_mismatches(nds.screen(typed))


def late_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sales landed in a later day's file, with the delay in days."""
    return checks.late_sale_lines(accepted_sales(spark, data_dir))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between business day and delivery, and repeated deliveries."""
    return checks.delivery_lateness(feed_files(spark, data_dir))


def quarantine_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines per landed file, by reason."""
    return checks.quarantine_by_file(screened_feed(spark, data_dir))


def holiday_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday keys that are no real date, lie outside the calendar or repeat."""
    return checks.holiday_list_check(holiday_list(spark, data_dir), cal.DEFAULT_START, cal.DEFAULT_END)


# ---------------------------------------------------------------- loads into a catalog


def _catalog(spark: SparkSession, name: str) -> TableCatalog:
    return TableCatalog(spark, work_path(spark, name))


def load_nds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1 into a fresh catalog; rows written per table (quarantine first)."""
    catalog = _catalog(spark, "warehouse")
    run_id = catalog.new_run()
    screened, quarantined = observed_screened_feed(spark, data_dir)
    counts = loads.load_nds(catalog, run_id, screened, quarantined)
    catalog.publish(run_id)
    return loads.counts_frame(spark, counts)


def load_dds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2 over a normalized store loaded from the feed; rows written per table."""
    catalog = _catalog(spark, "warehouse")
    nds_run = catalog.new_run()
    loads.load_nds(catalog, nds_run, stored_screened_feed(spark, data_dir))
    catalog.publish(nds_run)
    calendar = build_calendar(spark, data_dir)
    run_id = catalog.new_run()
    counts = loads.load_dds(
        catalog,
        run_id,
        loads.read_nds(catalog),
        calendar,
        cal.calendar_days(cal.DEFAULT_START, cal.DEFAULT_END),
        star.DEFAULT_AS_OF,
    )
    catalog.publish(run_id)
    return loads.counts_frame(spark, counts)


def _published_store(spark: SparkSession, data_dir: str) -> TableCatalog:
    """A fresh catalog with the feed's normalized store."""
    catalog = _catalog(spark, "warehouse")
    run_id = catalog.new_run()
    loads.load_nds(catalog, run_id, stored_screened_feed(spark, data_dir))
    catalog.publish(run_id)
    return catalog


def merge_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that disappear from the store once labels that differ in case or outer spaces are merged."""
    return merging.merge_labels(_published_store(spark, data_dir))


def quarantine_repair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales recovered from the quarantine of a loaded store and added to its orders."""
    catalog = _published_store(spark, data_dir)
    return corrections.repair_quarantine(catalog, sales_feed(spark, data_dir))


def trace_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every feed line ended up, why, and the revenue counted from it."""
    screened = materialize(screened_feed(spark, data_dir), "screened-feed")
    return tracing.trace_lines(screened, build_calendar(spark, data_dir), star.DEFAULT_AS_OF)


def rejudge_rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected orders that became facts once the run date and the calendar moved on."""
    catalog = _catalog(spark, "warehouse")
    holidays = holiday_list(spark, data_dir)
    loads.full_warehouse_rebuild(spark, catalog, stored_screened_feed(spark, data_dir), holidays, as_of=star.DEFAULT_AS_OF)
    calendar = cal.build_calendar(spark, "2018-12-01", "2019-04-30", holidays)
    return corrections.rejudge_rejected_orders(catalog, calendar, as_of="2019-04-01 00:00")


def full_warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layers, job 1, calendar and job 2 in one published run; rows per table."""
    catalog = _catalog(spark, "warehouse")
    screened, quarantined = observed_screened_feed(spark, data_dir)
    counts = loads.full_warehouse_rebuild(
        spark, catalog, screened, holiday_list(spark, data_dir), quarantined=quarantined, as_of=star.DEFAULT_AS_OF
    )
    return loads.counts_frame(spark, counts)


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse, then run every constraint over the published tables."""
    catalog = _catalog(spark, "warehouse")
    loads.full_warehouse_rebuild(
        spark, catalog, stored_screened_feed(spark, data_dir), holiday_list(spark, data_dir), as_of=star.DEFAULT_AS_OF
    )
    return loads.integrity_report(catalog)


# ---------------------------------------------------------------- store edits, exports, connectors


def delete_city_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete requests against the city table, refused while branches refer to a city."""
    store = _lookup_store(spark, data_dir)
    return maintenance.delete_city_requests(spark, store.city, store.branch)


def city_key_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The branch table after every city key c is changed to c + 1000."""
    store = _lookup_store(spark, data_dir)
    city, branch = maintenance.cascade_city_keys(store.city, store.branch, 1000)
    catalog = _catalog(spark, "warehouse")
    run_id = catalog.new_run()
    for name, table in (("city", city), ("branch", branch)):
        catalog.write(run_id, f"nds.{name}", table)
    catalog.publish(run_id)
    return catalog.read("nds.branch")


def publish_fact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact written in month folders (month_key = yyyyMM) and read back."""
    fact = fact_order(spark, data_dir).withColumn("month_key", month_key(F.col("date_key")))
    path = work_path(spark, "fact-by-month")
    write_partitioned(fact, path, ["month_key"])
    stored = spark.read.parquet(path)
    return stored.select(*fact.columns)


def quarantine_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows written as headered CSV (only when any) and read back as text."""
    rows = quarantined_rows(spark, data_dir)
    path = work_path(spark, "quarantine-csv")
    written = write_csv_if_any(rows, path)
    if written == 0:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in rows.columns))
    return read_text_csv(spark, path, rows.columns)


DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def jdbc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the nine normalized tables over JDBC, parents first, and read them back.

    The database is an in-memory Derby instance inside this Spark process;
    pass a real URL to ``ledgerloom.sources.jdbc`` for a shared database.
    """
    store = normalized_store(spark, data_dir)
    url = f"jdbc:derby:memory:ledgerloom_{uuid.uuid4().hex};create=true"
    props = {"driver": DERBY_DRIVER}
    rows = []
    for name in NDS_WRITE_ORDER:
        jdbc.jdbc_append(store.table(name), url, name, props)
    for name in NDS_WRITE_ORDER:
        expected = store.table(name)
        back = jdbc.jdbc_read(spark, url, name, props).select(
            *[F.col(f.name).cast(f.dataType) for f in expected.schema.fields]
        )
        same = back.exceptAll(expected).limit(1).count() == 0 and expected.exceptAll(back).limit(1).count() == 0
        rows.append((f"nds.{name}", back.count(), same))
    return spark.createDataFrame(rows, "table_name string, row_count long, same boolean")


# ---------------------------------------------------------------- streaming


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A pattern, since the table may be one file or a folder of part files.
    return ingest.feed_stream(spark, f"{data_dir}/sales_feed.parque[t]")


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a clean sink and a quarantine sink; return the clean sink."""
    root = work_path(spark, "stream-ingest")
    query = ingest.start_feed_ingest(
        _feed_stream(spark, data_dir), f"{root}/clean", f"{root}/quarantine", f"{root}/_checkpoint"
    )
    query.awaitTermination()
    return ingest.read_batches(spark, f"{root}/clean", ACCEPTED_COLUMNS)


def stream_daily_branch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sales per sale day and branch, kept up to date as feed lines land."""
    root = work_path(spark, "stream-totals")
    query = ingest.start_running_totals(
        ingest.daily_branch_totals(_feed_stream(spark, data_dir)), f"{root}/totals", f"{root}/_checkpoint"
    )
    query.awaitTermination()
    return ingest.latest_totals(spark, f"{root}/totals", ["sale_date", "branch"]).select(
        "sale_date", "branch", "lines", "quantity", "gross"
    )


def stream_quarantine_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines per file day and reason, kept up to date as files land."""
    root = work_path(spark, "stream-quarantine")
    query = ingest.start_running_totals(
        ingest.quarantine_counters(_feed_stream(spark, data_dir)), f"{root}/counters", f"{root}/_checkpoint"
    )
    query.awaitTermination()
    counters = ingest.latest_totals(spark, f"{root}/counters", ["file_date"])
    return ingest.quarantine_monitor_view(counters)


def daily_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store day by day (in two runs, resuming), then list every stored key."""
    store = incremental.IncrementalStore(spark, work_path(spark, "incremental"))
    feed, deliveries = sales_feed(spark, data_dir), feed_files(spark, data_dir)
    pending = incremental.pending_days(store, deliveries)
    incremental.run_incremental(store, feed, deliveries, max_days=len(pending) // 2)
    incremental.run_incremental(store, feed, deliveries)
    return incremental.stored_keys(store)


def branch_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue of each branch forecast for four weeks after the loaded quarter."""
    # The star takes no sales of its as-of day, so the history ends the day before.
    last_day = (star.DEFAULT_AS_OF - dt.timedelta(days=1)).date()
    return forecast.forecast(_star(spark, data_dir), cal.DEFAULT_START, cal.DEFAULT_END, last_day=last_day)


def quarantine_trend_by_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined share of each register's lines per ISO week of the file day."""
    return checks.quarantine_trend_by_register(screened_feed(spark, data_dir))


def branch_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error per branch over the quarter's last two complete weeks, which the forecast doesn't see."""
    last_day = (star.DEFAULT_AS_OF - dt.timedelta(days=1)).date()
    return forecast.accuracy(_star(spark, data_dir), cal.DEFAULT_START, last_day - dt.timedelta(days=14), 14)


def product_line_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product lines bought together on one receipt, and how much more often than chance."""
    return reports.product_line_affinity(_star(spark, data_dir))


# A first load takes up to a year of deliveries at once.
FIRST_LOAD_DAYS = 366


def _loaded_store(spark: SparkSession, data_dir: str) -> tuple[incremental.IncrementalStore, DataFrame]:
    """A store with every delivery loaded, and the delivery log."""
    store = incremental.IncrementalStore(spark, work_path(spark, "incremental"))
    deliveries = feed_files(spark, data_dir)
    incremental.run_incremental(store, sales_feed(spark, data_dir), deliveries, batch_days=FIRST_LOAD_DAYS)
    return store, deliveries


def _refreshed_star(spark: SparkSession, data_dir: str) -> tuple[incremental.IncrementalStore, DataFrame]:
    """A store with every delivery loaded and its star up to date, and the delivery log."""
    store, deliveries = _loaded_store(spark, data_dir)
    calendar = materialize(build_calendar(spark, data_dir), "calendar")
    daily_star.refresh_star(store, calendar, batch_days=FIRST_LOAD_DAYS)
    return store, deliveries


def incremental_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that the day-by-day load appended per delivery day, with those loaded again."""
    return incremental.order_audit(*_loaded_store(spark, data_dir))


def daily_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension rows, facts and rejects that each delivery day adds to the star."""
    return daily_star.refresh_report(*_refreshed_star(spark, data_dir))


def incremental_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's daily sales table after the last delivery day, with later revisions."""
    return daily_star.sales_summary(_refreshed_star(spark, data_dir)[0])


def retract_repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily branch sales that fall once lines of repeated deliveries are taken out of the warehouse."""
    return daily_star.retract_repeated_deliveries(*_refreshed_star(spark, data_dir))


def create_warehouse_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create every warehouse table, empty but for the calendar, and list their columns."""
    catalog = _catalog(spark, "warehouse")
    loads.create_warehouse_layers(catalog, build_calendar(spark, data_dir))
    return loads.describe_layers(catalog)
