"""Job 2 logic: normalized store -> star schema (dimensions, fact) and rejects.

Dimension ids are dense ranks of the normalized ids, assigned before the
quality rules run, so rejected profiles and products leave gaps.  Orders are
tagged with every reason that keeps them out of the fact in one projection;
the fact and the rejected orders are two filters of the same tagged rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import date_key
from ledgerloom.functions.money import narrow, sales_price_exact
from ledgerloom.functions.parsing import INVOICE_TEXT
from ledgerloom.operators.keys import dense_rank_of
from ledgerloom.operators.lookup import bounded_broadcast, flatten_lookup
from ledgerloom.operators.quality import REASONS, accepted, reasons, rejected
from ledgerloom.schemas import AMOUNT, FACT_COLUMNS, PRICE, REJECTED_ORDER_COLUMNS

RATING_RANGE = "rating_range"
NONPOSITIVE_PRICE = "nonpositive_price"

# Star load "as of" the end of the loaded quarter.
DEFAULT_AS_OF = dt.datetime(2019, 3, 30, 0, 0)


def _size(sizes: dict | None, name: str) -> int | None:
    return (sizes or {}).get(name)


def dim_branch(branch: DataFrame, city: DataFrame, sizes: dict | None = None) -> DataFrame:
    keyed = dense_rank_of(branch, "branch_id", "id", rows=_size(sizes, "branch"))
    labelled = flatten_lookup(keyed, city, "city_id", rows=_size(sizes, "city"))
    return labelled.select("id", "branch_id", "branch", "city")


def customer_profiles(
    customer: DataFrame,
    gender: DataFrame,
    customertype: DataFrame,
    sizes: dict | None = None,
) -> DataFrame:
    """Every normalized customer with its dimension id, labels and rule verdict."""
    keyed = dense_rank_of(customer, "customer_id", "id", rows=_size(sizes, "customer"))
    labelled = flatten_lookup(keyed, gender, "gender_id", rows=_size(sizes, "gender"))
    labelled = flatten_lookup(
        labelled, customertype, "customertype_id", rows=_size(sizes, "customertype")
    )
    rating = F.col("rating")
    return labelled.select(
        "id",
        "customer_id",
        "gender",
        "customertype",
        "rating",
        reasons([(RATING_RANGE, ~rating.between(F.lit(1), F.lit(10)))]).alias(REASONS),
    )


def dim_customer(profiles: DataFrame) -> DataFrame:
    return accepted(profiles).select("id", "customer_id", "gender", "customertype", "rating")


def rejected_customer(profiles: DataFrame) -> DataFrame:
    return rejected(profiles).select("customer_id", "gender", "customertype", "rating", REASONS)


def product_profiles(
    product: DataFrame, productline: DataFrame, sizes: dict | None = None
) -> DataFrame:
    keyed = dense_rank_of(product, "product_id", "id", rows=_size(sizes, "product"))
    labelled = flatten_lookup(
        keyed, productline, "productline_id", rows=_size(sizes, "productline")
    )
    return labelled.select(
        "id",
        "product_id",
        "productline",
        "unitprice",
        reasons([(NONPOSITIVE_PRICE, F.col("unitprice") <= 0)]).alias(REASONS),
    )


def dim_product(profiles: DataFrame) -> DataFrame:
    return accepted(profiles).select("id", "product_id", "productline", "unitprice")


def rejected_product(profiles: DataFrame) -> DataFrame:
    return rejected(profiles).select("product_id", "productline", "unitprice", REASONS)


def dim_paymenttype(paymenttype: DataFrame, sizes: dict | None = None) -> DataFrame:
    rows = _size(sizes, "paymenttype")
    return dense_rank_of(paymenttype, "paymenttype_id", "id", rows=rows).select(
        "id", "paymenttype_id", "paymenttype"
    )


@dataclass
class StarDimensions:
    branch: DataFrame
    customer: DataFrame
    product: DataFrame
    paymenttype: DataFrame
    calendar: DataFrame
    customer_profiles: DataFrame
    product_profiles: DataFrame
    sizes: dict


def build_dimensions(
    nds: dict[str, DataFrame],
    calendar: DataFrame,
    sizes: dict | None = None,
    calendar_rows: int | None = None,
) -> StarDimensions:
    """The four dimensions over normalized tables whose row counts are ``sizes``."""
    customers = customer_profiles(nds["customer"], nds["gender"], nds["customertype"], sizes)
    products = product_profiles(nds["product"], nds["productline"], sizes)
    known = dict(sizes or {})
    known["calendar"] = calendar_rows
    return StarDimensions(
        branch=dim_branch(nds["branch"], nds["city"], sizes),
        customer=dim_customer(customers),
        product=dim_product(products),
        paymenttype=dim_paymenttype(nds["paymenttype"], sizes),
        calendar=calendar,
        customer_profiles=customers,
        product_profiles=products,
        sizes=known,
    )


def dense_dimensions(store, calendar: DataFrame, calendar_rows: int | None = None) -> StarDimensions:
    """Dimensions of a store whose ids are dense, 0-based and carry their labels.

    The dense rank of a dense 0-based id is the id itself, so the dimension
    id equals the normalized id; labels come with the entity rows, so no
    ranking window or lookup join is needed.
    """
    rating = F.col("rating")
    customers = store.customer_natural.select(
        F.col("customer_id").alias("id"),
        "customer_id",
        "gender",
        "customertype",
        "rating",
        reasons([(RATING_RANGE, ~rating.between(F.lit(1), F.lit(10)))]).alias(REASONS),
    )
    products = store.product_natural.select(
        F.col("product_id").alias("id"),
        "product_id",
        "productline",
        "unitprice",
        reasons([(NONPOSITIVE_PRICE, F.col("unitprice") <= 0)]).alias(REASONS),
    )
    known = dict(store.sizes)
    known["calendar"] = calendar_rows
    return StarDimensions(
        branch=store.branch_natural.select(F.col("branch_id").alias("id"), "branch_id", "branch", "city"),
        customer=dim_customer(customers),
        product=dim_product(products),
        paymenttype=store.paymenttype.select(
            F.col("paymenttype_id").alias("id"), "paymenttype_id", "paymenttype"
        ),
        calendar=calendar,
        customer_profiles=customers,
        product_profiles=products,
        sizes=known,
    )


def _attach(
    df: DataFrame,
    dim: DataFrame,
    source_id: str,
    key: str,
    labels: list[str],
    rows: int | None,
) -> DataFrame:
    """Add a dimension's key and labels, found by ``source_id`` or, where ``df`` lacks it, by the labels."""
    if source_id in df.columns:
        side = dim.select(F.col("id").alias(key), source_id, *labels)
        return df.join(bounded_broadcast(side, rows=rows), source_id, "left")
    found = df.join(bounded_broadcast(dim.select(F.col("id").alias(key), *labels), rows=rows), labels, "left")
    return found.withColumns({c: F.when(F.col(key).isNotNull(), F.col(c)) for c in labels})


def wall_clock(value) -> F.Column:
    """A timestamp-without-zone literal that no session time zone can shift."""
    if isinstance(value, F.Column):
        return value
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def tag_orders(order: DataFrame, dims: StarDimensions, as_of=None) -> DataFrame:
    """Every normalized order with its keys, measures, labels and reject reasons.

    Orders refer to branch, customer, product and payment type by id, or by natural key.
    Dimension labels ride along so the readable star view needs no second
    round of joins.  Amounts are computed exactly and narrowed to their
    stored types; an overflow leaves the amount NULL and rejects the order.
    Sales after ``as_of`` are rejected; it defaults to the time of the run.
    """
    as_of_ts = wall_clock(dt.datetime.now() if as_of is None else as_of)
    rows = order.withColumn("date_key", date_key(F.col("dt")).cast("int"))
    size = dims.sizes.get
    rows = _attach(rows, dims.branch, "branch_id", "branch_key", ["branch", "city"], size("branch"))
    rows = _attach(
        rows,
        dims.customer,
        "customer_id",
        "customer_key",
        ["gender", "customertype", "rating"],
        size("customer"),
    )
    rows = _attach(
        rows, dims.product, "product_id", "product_key", ["productline", "unitprice"], size("product")
    )
    rows = _attach(
        rows, dims.paymenttype, "paymenttype_id", "paymenttype_key", ["paymenttype"], size("paymenttype")
    )
    calendar = dims.calendar.select(
        F.col("id").alias("date_key"),
        F.lit(True).alias("_in_calendar"),
        "day",
        "week_number",
        "month",
        "year",
        "work_day",
        "weekend",
        "holiday",
    )
    rows = rows.join(bounded_broadcast(calendar, rows=size("calendar")), "date_key", "left")

    exact_price = sales_price_exact(F.col("unitprice"), F.col("quantity"))
    exact_total = exact_price + F.col("tax")
    rows = rows.withColumns(
        {
            "salesprice": narrow(exact_price, PRICE),
            "total": narrow(exact_total, AMOUNT),
            "_overflow": (exact_price.isNotNull() & narrow(exact_price, PRICE).isNull())
            | (exact_total.isNotNull() & narrow(exact_total, AMOUNT).isNull()),
        }
    )
    c = F.col
    rules = [
        ("future_date", c("dt") > as_of_ts),
        ("nonpositive_quantity", c("quantity") <= 0),
        ("tax_range", (c("tax") < 0) | (exact_price.isNotNull() & (c("tax") > exact_price))),
        ("invoice_format", ~c("invoice").rlike(INVOICE_TEXT)),
        ("unknown_date", c("_in_calendar").isNull()),
        ("unknown_branch", c("branch_key").isNull()),
        ("unknown_customer", c("customer_key").isNull()),
        ("unknown_product", c("product_key").isNull()),
        ("unknown_paymenttype", c("paymenttype_key").isNull()),
        ("amount_overflow", c("_overflow")),
    ]
    return rows.withColumn(REASONS, reasons(rules)).drop("_overflow", "_in_calendar")


def fact_order(tagged: DataFrame) -> DataFrame:
    return accepted(tagged).select(*FACT_COLUMNS)


def rejected_order(tagged: DataFrame) -> DataFrame:
    return rejected(tagged).select(*REJECTED_ORDER_COLUMNS)


STAR_VIEW_COLUMNS = [
    "date_key",
    "dt",
    "invoice",
    "quantity",
    "unitprice",
    "salesprice",
    "tax",
    "total",
    "branch",
    "city",
    "customertype",
    "gender",
    "rating",
    "productline",
    "paymenttype",
    "day",
    "week_number",
    "month",
    "year",
    "work_day",
    "weekend",
    "holiday",
]


def sales_star_view(tagged: DataFrame) -> DataFrame:
    """Fact rows with readable labels and calendar attributes."""
    return accepted(tagged).select(*STAR_VIEW_COLUMNS)


def star_view_from_tables(fact: DataFrame, dims: StarDimensions) -> DataFrame:
    """The readable star join over stored fact and dimension tables."""
    rows = fact
    for dim, key, labels in [
        (dims.branch, "branch_key", ["branch", "city"]),
        (dims.customer, "customer_key", ["customertype", "gender", "rating"]),
        (dims.product, "product_key", ["productline"]),
        (dims.paymenttype, "paymenttype_key", ["paymenttype"]),
    ]:
        side = dim.select(F.col("id").alias(key), *labels)
        rows = rows.join(bounded_broadcast(side), key, "left")
    cal = dims.calendar.select(
        F.col("id").alias("date_key"),
        "day",
        "week_number",
        "month",
        "year",
        "work_day",
        "weekend",
        "holiday",
    )
    rows = rows.join(bounded_broadcast(cal, rows=dims.sizes.get("calendar")), "date_key", "left")
    return rows.select(*STAR_VIEW_COLUMNS)
