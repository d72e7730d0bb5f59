"""Checks of the landed feed and the delivery log.

Each check returns the offending rows (an empty result means the input
passes).  Grouping checks aggregate partially before their shuffle, so a
file or line delivered many times collapses on the map side, and the few
joins are against deduplicated or aggregated sides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.parsing import file_date, parse_decimal, parse_int
from ledgerloom.functions.money import sales_price_exact
from ledgerloom.operators.lookup import bounded_broadcast
from ledgerloom.schemas import AMOUNT, EXPORT_FIELDS, FEED_FIELDS, REQUIRED_TYPED
from ledgerloom.sources.feed import distinct_lines

# Raw numeric fields and the typed column each one feeds.
NUMERIC_FIELDS = {
    "unit_price": "unitprice",
    "quantity": "quantity",
    "tax_5pct": "tax",
    "rating": "rating",
}
# Raw label fields whose text must fit varchar(250).
LABEL_FIELDS = ["invoice_id", "branch", "city", "customer_type", "gender", "product_line", "payment"]
MAX_LABEL = 250


def required_value_check(typed: DataFrame) -> DataFrame:
    """One row per feed line and required field that is NULL there."""
    missing = F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_TYPED])
    )
    return typed.select("load_file", "line_no", F.explode(missing).alias("column_name"))


def repeated_line_keys(raw: DataFrame) -> DataFrame:
    """File-and-line positions held by more than one landed row."""
    return (
        raw.groupBy("load_file", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def branch_city_conflicts(accepted: DataFrame) -> DataFrame:
    """Branches that accepted sales place in more than one city."""
    return (
        accepted.groupBy("branch")
        .agg(
            F.array_sort(F.collect_set("city")).alias("cities"),
            F.count(F.lit(1)).alias("sales"),
        )
        .where(F.size("cities") > 1)
    )


def orphan_feed_lines(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Feed lines whose file has no recorded delivery (a NULL file is an orphan)."""
    delivered = deliveries.select("load_file").where(F.col("load_file").isNotNull()).distinct()
    return raw.select("load_file", "line_no").join(
        bounded_broadcast(delivered), "load_file", "left_anti"
    )


def feed_field_overflow(raw: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """Present field texts that fail their declared type, and labels over 250 characters."""
    problems = []
    for field, _typed in NUMERIC_FIELDS.items():
        text = F.col(field)
        if field == "quantity":
            value = parse_int(text)
        else:
            precision, scale = {"unit_price": (20, 2), "tax_5pct": (20, 4), "rating": (3, 1)}[field]
            value = parse_decimal(text, precision, scale)
        bad = text.isNotNull() & (text != F.lit("")) & value.isNull()
        problems.append(
            F.when(bad, F.struct(F.lit(field).alias("column_name"), text.alias("raw_value"), F.lit("unreadable").alias("problem")))
        )
    for field in LABEL_FIELDS:
        text = F.col(field)
        problems.append(
            F.when(
                F.char_length(text) > MAX_LABEL,
                F.struct(F.lit(field).alias("column_name"), text.alias("raw_value"), F.lit("too_long").alias("problem")),
            )
        )
    return raw.select(
        "load_file", "line_no", F.explode(F.array_compact(F.array(*problems))).alias("p")
    ).select("load_file", "line_no", "p.column_name", "p.raw_value", "p.problem")


def feed_row_count_mismatch(deliveries: DataFrame, raw: DataFrame) -> DataFrame:
    """Deliveries whose declared row count is missing or differs from the landed lines."""
    found = raw.select("load_file", "line_no").distinct().groupBy("load_file").agg(
        F.count(F.lit(1)).alias("found_lines")
    )
    joined = deliveries.join(found, "load_file", "left").select(
        "delivery_id",
        "load_file",
        "row_count",
        F.coalesce(F.col("found_lines"), F.lit(0)).cast("long").alias("found_lines"),
    )
    return joined.where(
        F.col("row_count").isNull() | (F.col("row_count") != F.col("found_lines"))
    ).withColumn(
        "status", F.when(F.col("row_count").isNull(), F.lit("undeclared")).otherwise(F.lit("mismatch"))
    )


def distinct_landed_lines(raw: DataFrame) -> DataFrame:
    """Each (load_file, line_no) once; lines with equal fields but other positions stay."""
    return distinct_lines(raw.select(*FEED_FIELDS))


def duplicate_feed_lines(raw: DataFrame) -> DataFrame:
    """Lines whose 17 export fields repeat a line with a smaller line_no in the same file.

    Only each line's place and a 128-bit digest of its fields (NULL and empty
    text differ) are shuffled, never the texts.  The smallest line_no of each
    group comes from a grouped aggregation, not a window, so no task has to
    hold a whole group.
    """
    digest = F.md5(F.to_json(F.array(*EXPORT_FIELDS)).cast("binary")).alias("_digest")
    lines = raw.select("load_file", "line_no", digest).dropDuplicates(["load_file", "line_no"])
    first = lines.groupBy("load_file", "_digest").agg(F.min("line_no").alias("first_line_no"))
    repeated = lines.join(first, ["load_file", "_digest"]).where(F.col("line_no") > F.col("first_line_no"))
    return repeated.select("load_file", "line_no", "first_line_no")


def feed_field_profile(raw: DataFrame) -> DataFrame:
    """Rows, missing values, distinct values and longest text of each feed column.

    The 19 columns are unpivoted into (column, value) pairs and aggregated in
    two steps: per distinct value first (map-side combined), then per column,
    so no column's values are ever held together.
    """
    as_text = raw.select(*[F.col(c).cast("string").alias(c) for c in FEED_FIELDS])
    pairs = as_text.unpivot([], FEED_FIELDS, "column_name", "value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    missing = F.col("value").isNull() | (F.col("value") == F.lit(""))
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).cast("long").alias("missing"),
        F.count_if(~missing).cast("long").alias("distinct_values"),
        F.max(F.when(~missing, F.char_length("value"))).cast("int").alias("max_length"),
    )


TAX_RATE = "0.05"


def tax_rate_deviations(accepted: DataFrame) -> DataFrame:
    """Accepted sales whose tax is not 5% of unit price times quantity."""
    exact = sales_price_exact(F.col("unitprice"), F.col("quantity")) * F.lit(TAX_RATE).cast(
        T.DecimalType(3, 2)
    )
    return accepted.where(F.col("tax") != exact).select(
        "load_file",
        "line_no",
        "invoice",
        "tax",
        exact.try_cast(AMOUNT).alias("expected_tax"),
        (F.col("tax") - exact).try_cast(AMOUNT).alias("difference"),
    )


def register_total_mismatches(screened_with_total: DataFrame) -> DataFrame:
    """Accepted sales whose register total is missing or differs from price x quantity + tax.

    The register's own total travels in the same row as the typed fields, so
    no join back to the landed feed is needed.
    """
    accepted = screened_with_total.where(F.col("_reason").isNull())
    exact = sales_price_exact(F.col("unitprice"), F.col("quantity")) + F.col("tax")
    register = parse_decimal(F.col("register_total_text"), 20, 4)
    # The exact amount is compared: one too large for the output still differs.
    return accepted.where(register.isNull() | (register != exact)).select(
        "load_file", "line_no", register.alias("register_total"), exact.try_cast(AMOUNT).alias("computed")
    )


def late_sale_lines(accepted: DataFrame) -> DataFrame:
    """Accepted sales that arrived in a later day's file than their sale day."""
    rows = accepted.select(
        "load_file",
        "line_no",
        F.to_date("dt").alias("sale_date"),
        file_date(F.col("load_file")).alias("file_date"),
    )
    return rows.where(F.col("sale_date") < F.col("file_date")).withColumn(
        "days_late", F.datediff("file_date", "sale_date").cast("int")
    )


def delivery_lateness(deliveries: DataFrame) -> DataFrame:
    """Days between business day and delivery, and whether an earlier delivery exists."""
    first = deliveries.groupBy("load_file").agg(
        F.min(F.struct("delivered_at", "delivery_id")).alias("_first")
    )
    return deliveries.join(first, "load_file", "left").select(
        "delivery_id",
        "load_file",
        "business_date",
        F.datediff(F.to_date("delivered_at"), F.col("business_date")).cast("int").alias("days_after"),
        (
            (F.col("_first.delivered_at") != F.col("delivered_at"))
            | (F.col("_first.delivery_id") != F.col("delivery_id"))
        ).alias("redelivery"),
    )


def quarantine_by_file(screened: DataFrame) -> DataFrame:
    """Per landed file: lines, quarantined lines by reason and the quarantined share."""
    reason = F.col("_reason")
    return screened.groupBy("load_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNotNull()).alias("quarantined"),
        F.count_if(reason == F.lit("null_value")).alias("null_value"),
        F.count_if(reason == F.lit("bad_timestamp")).alias("bad_timestamp"),
    ).withColumn("quarantined_share", F.col("quarantined").cast("double") / F.col("lines"))


def holiday_list_check(holidays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Holiday keys that are no real date, lie outside the calendar or repeat."""
    per_key = holidays.groupBy("holiday_key").agg(F.count(F.lit(1)).alias("rows"))
    text = F.col("holiday_key").cast("string")
    day = F.when(text.rlike(r"^[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))
    real = day.isNotNull() & (F.date_format(day, "yyyyMMdd") == text)
    problem = (
        F.when(~real | day.isNull(), F.lit("not_a_date"))
        .when((day < F.lit(start)) | (day > F.lit(end)), F.lit("out_of_range"))
        .when(F.col("rows") > 1, F.lit("repeated"))
    )
    return per_key.select("holiday_key", problem.alias("problem"), "rows").where(
        F.col("problem").isNotNull()
    )


def quarantine_trend_by_register(screened: DataFrame) -> DataFrame:
    """Quarantined share per register (store code in the file name) and ISO week of the file day.

    Shows whether one register's export quality drifts over time; a file
    name that does not follow ``pos/yyyyMMdd/<store>_<nn>.csv`` groups under
    a NULL store code and week.
    """
    store = F.regexp_extract(F.col("load_file"), r"^pos/[0-9]{8}/(.+)_[0-9]+\.csv$", 1)
    day = file_date(F.col("load_file"))
    reason = F.col("_reason")
    return (
        screened.groupBy(
            F.when(store != F.lit(""), store).alias("store_code"),
            F.extract(F.lit("YEAROFWEEK"), day).cast("int").alias("iso_year"),
            F.weekofyear(day).cast("int").alias("iso_week"),
        )
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(reason.isNotNull()).alias("quarantined"))
        .withColumn("quarantined_share", F.col("quarantined").cast("double") / F.col("lines"))
    )
