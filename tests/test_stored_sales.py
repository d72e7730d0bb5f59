"""What is stored of a typed feed, and how its keys and dimensions are found again."""

from __future__ import annotations

from ledgerloom import jobs
from ledgerloom.plans import normalized as nds
from ledgerloom.plans import star
from ledgerloom.schemas import FACT_COLUMNS, RAW_FEED_SCHEMA, REJECTED_ORDER_COLUMNS
from tests.helpers import spark_rows


def write_feed(spark, folder: str) -> None:
    # Made up for the test: two sales, one whose rating and price are rejected, and one without a quantity.
    rows = [
        ("100-10-0001", "A", "Alpha", "Member", "Female", "Toys", "10.00", "2", "1.0", None, "1/5/2019", "13:08", "Cash", *[None] * 3, "9.1"),
        ("100-10-0002", "B", "Alpha", "Normal", "Female", "Food", "10.00", "1", "0.5", None, "1/6/2019", "13:08", "Card", *[None] * 3, "9.1"),
        ("100-10-0003", "B", "Alpha", "Normal", "Male", "Food", "0.00", "1", "0.0", None, "1/6/2019", "13:08", "Card", *[None] * 3, "0.5"),
        ("100-10-0004", "B", "Alpha", "Normal", "Male", "Food", "1.00", None, "0.0", None, "1/6/2019", "13:08", "Card", *[None] * 3, "9.1"),
    ]
    lines = [(*row, "pos/1.csv", n) for n, row in enumerate(rows, 1)]
    spark.createDataFrame(lines, RAW_FEED_SCHEMA).write.parquet(f"{folder}/sales_feed.parquet")
    spark.createDataFrame([(20190106, "A day")], "holiday_key int, holiday_name string").write.parquet(f"{folder}/holiday_list.parquet")


def test_only_quarantined_lines_keep_their_place_and_time_text(spark, scratch_dir):
    write_feed(spark, scratch_dir)
    stored = jobs.stored_screened_feed(spark, scratch_dir).orderBy("invoice").select("load_file", "line_no", "date", "time").collect()
    assert [tuple(r) for r in stored] == [(None,) * 4] * 3 + [("pos/1.csv", 4, "1/6/2019", "13:08")]


def test_dimensions_are_found_by_natural_keys_as_by_ids(spark, scratch_dir):
    write_feed(spark, scratch_dir)
    store = jobs.normalized_store(spark, scratch_dir)
    assert store.sizes == {"city": 1, "gender": 2, "customertype": 2, "productline": 2, "paymenttype": 2, "branch": 2, "product": 3, "customer": 3, "order": None}
    dims = jobs.star_dimensions(spark, scratch_dir, store)
    by_id, by_name = (star.tag_orders(orders, dims, star.DEFAULT_AS_OF) for orders in (store.order_rows, store.sales))
    columns = list(dict.fromkeys([*FACT_COLUMNS, *REJECTED_ORDER_COLUMNS, *star.STAR_VIEW_COLUMNS]))
    assert spark_rows(by_name.select(columns)) == spark_rows(by_id.select(columns))
    assert [tuple(r) for r in star.rejected_order(by_name).select("invoice", "unitprice", "reject_reasons").collect()] == [
        ("100-10-0003", None, ["unknown_customer", "unknown_product"])
    ]


def test_value_domains_carry_the_first_day(spark):
    sales = [("A", "Alpha", 2), ("B", "Alpha", 1)]
    rows = [(city, "Female", "Member", "Toys", "Cash", branch, 10, 9, day) for branch, city, day in sales]
    accepted = spark.createDataFrame(rows, [*nds.DOMAIN_COLUMNS, "day"])
    found = {(r["domain"], r["branch"], r["city"], r["day"]) for r in nds.value_domains(accepted, "day").collect()}
    others = {(d, None, None, 1) for d in ("gender", "customertype", "productline", "paymenttype", "product", "customer")}
    assert found == others | {("city", None, "Alpha", 1), ("branch", "A", "Alpha", 2), ("branch", "B", "Alpha", 1)}
