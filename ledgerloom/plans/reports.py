"""Dashboard reports over the star schema.

Every report is a grouped aggregation with partial (map-side) aggregation
before its shuffle, so a hot branch or product line collapses to one partial
row per task instead of flooding one reducer.  Sums of money stay exact
decimals; shares and averages are doubles computed from the exact sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.dates import month_key
from ledgerloom.operators.lookup import bounded_broadcast
from ledgerloom.sources.tables import materialize

MONEY_SUM = T.DecimalType(30, 4)
PRICE_SUM = T.DecimalType(30, 2)


def _sum(col: str, target: T.DecimalType = MONEY_SUM) -> F.Column:
    return F.sum(col).cast(target)


def hourly_sales_profile(star: DataFrame) -> DataFrame:
    """Lines and revenue by ISO weekday and hour of day (wall clock)."""
    return star.groupBy(F.col("day"), F.hour("dt").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), _sum("total").alias("total")
    ).select(F.col("day").cast("int"), F.col("hour").cast("int"), "lines", "total")


def product_line_share_by_branch(star: DataFrame) -> DataFrame:
    """Each product line's share of its branch's revenue."""
    per_line = star.groupBy("branch", "productline").agg(_sum("total").alias("total"))
    # The window runs over the aggregated rows: one per (branch, line).
    branch_total = F.sum("total").over(Window.partitionBy("branch"))
    return per_line.select(
        "branch",
        "productline",
        "total",
        (F.col("total").cast("double") / branch_total.cast("double")).alias("share"),
    )


def sales_rollup_city_branch(star: DataFrame) -> DataFrame:
    """Branch rows, city subtotals and the grand total in one result."""
    return star.rollup("city", "branch").agg(
        F.count(F.lit(1)).alias("lines"), _sum("total").alias("total")
    )


def rating_by_branch(star: DataFrame) -> DataFrame:
    return star.groupBy("branch").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def approx_distinct_invoices(star: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct receipts per month and branch."""
    return star.groupBy(month_key(F.col("date_key")).alias("month_key"), "branch").agg(
        F.approx_count_distinct("invoice", rsd).cast("double").alias("est_invoices")
    )


def approx_line_total_quantiles(star: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of line total per branch.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    (rank error at most 1 / accuracy), merged across tasks.
    """
    q = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return star.groupBy("branch").agg(q.alias("q")).select(
        "branch",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_heavy_branches(star: DataFrame, share: float = 0.05) -> DataFrame:
    """Branches holding at least ``share`` of all fact lines, in one pass.

    Branch counts are a map-side combined aggregation whose output has one
    row per branch; the grand total is a window over that small result, so
    the fact table is read once.
    """
    per_branch = star.groupBy("branch").agg(F.count(F.lit(1)).alias("est_lines"))
    total = F.sum("est_lines").over(Window.partitionBy(F.lit(0)))
    return (
        per_branch.withColumn("_all", total)
        .where(F.col("est_lines") >= F.col("_all") * F.lit(share))
        .select("branch", F.col("est_lines").cast("long"))
    )


def daily_sales_by_branch(star: DataFrame) -> DataFrame:
    return star.groupBy("date_key", "branch").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        _sum("salesprice", PRICE_SUM).alias("salesprice"),
        _sum("tax").alias("tax"),
        _sum("total").alias("total"),
    )


def monthly_sales_by_product_line(star: DataFrame) -> DataFrame:
    return star.groupBy(month_key(F.col("date_key")).alias("month_key"), "productline").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        _sum("salesprice", PRICE_SUM).alias("salesprice"),
        _sum("total").alias("total"),
    )


def weekly_sales_iso(star: DataFrame) -> DataFrame:
    return star.groupBy("year", "week_number").agg(
        F.count_distinct("invoice").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        _sum("total").alias("total"),
    )


def payment_mix_by_city(star: DataFrame) -> DataFrame:
    per_type = star.groupBy("city", "paymenttype").agg(
        F.count(F.lit(1)).alias("lines"), _sum("total").alias("total")
    )
    city_total = F.sum("total").over(Window.partitionBy("city"))
    return per_type.select(
        "city",
        "paymenttype",
        "lines",
        "total",
        (F.col("total").cast("double") / city_total.cast("double")).alias("share"),
    )


def customer_segment_spend(star: DataFrame) -> DataFrame:
    return star.groupBy("customertype", "gender").agg(
        F.count_distinct("invoice").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        _sum("total").alias("total"),
    ).withColumn("avg_line_total", F.col("total").cast("double") / F.col("lines"))


def invoice_baskets(star: DataFrame) -> DataFrame:
    return star.groupBy("invoice").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        _sum("salesprice", PRICE_SUM).alias("salesprice"),
        _sum("tax").alias("tax"),
        _sum("total").alias("total"),
        F.min("dt").alias("first_dt"),
        F.count_distinct("branch").alias("branches"),
    )


def top_products_by_line(fact: DataFrame, dim_product: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products of each line by revenue (ties: smaller key first).

    Revenue is aggregated per product first; the ranking window then runs
    over one row per product, and Spark pushes the rank limit below the
    shuffle as a per-task top-k.
    """
    revenue = fact.groupBy("product_key").agg(_sum("total").alias("revenue"))
    products = dim_product.select(
        F.col("id").alias("product_key"), "productline", "unitprice"
    )
    ranked = revenue.join(bounded_broadcast(products), "product_key").withColumn(
        "product_rank",
        F.row_number().over(
            Window.partitionBy("productline").orderBy(F.col("revenue").desc(), F.col("product_key"))
        ),
    )
    return ranked.where(F.col("product_rank") <= top).select(
        "productline", F.col("product_rank").cast("int"), "product_key", "unitprice", "revenue"
    )


def holiday_vs_workday_sales(calendar: DataFrame, star: DataFrame) -> DataFrame:
    """Average daily revenue per (holiday, work_day) class of calendar days."""
    daily = star.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total").alias("total")
    )
    days = calendar.select(F.col("id").alias("date_key"), "holiday", "work_day")
    per_day = days.join(daily, "date_key", "left")
    return per_day.groupBy("holiday", "work_day").agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(MONEY_SUM).alias("total"),
    ).withColumn("avg_total_per_day", F.col("total").cast("double") / F.col("days"))


def branch_running_totals(daily: DataFrame) -> DataFrame:
    """Cumulative revenue per branch over days (one window row per branch-day)."""
    w = Window.partitionBy("branch").orderBy("date_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "date_key",
        "branch",
        F.col("total").alias("day_total"),
        F.sum("total").over(w).cast(T.DecimalType(38, 4)).alias("running_total"),
    )


def branch_monthly_rank(star: DataFrame) -> DataFrame:
    monthly = star.groupBy(month_key(F.col("date_key")).alias("month_key"), "branch").agg(
        _sum("total").alias("total")
    )
    w = Window.partitionBy("month_key").orderBy(F.col("total").desc())
    return monthly.withColumn("month_rank", F.rank().over(w).cast("int"))


def price_points_by_line(dim_product: DataFrame) -> DataFrame:
    return dim_product.groupBy("productline").agg(
        F.count(F.lit(1)).alias("products"),
        F.min("unitprice").alias("min_price"),
        F.max("unitprice").alias("max_price"),
    )


def reject_rate_by_branch(tagged: DataFrame, branch: DataFrame) -> DataFrame:
    """Share of each normalized branch's orders that the star load rejects."""
    per_branch = tagged.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.size("reject_reasons") > 0).alias("rejected"),
    )
    return (
        branch.select("branch_id", "branch")
        .join(per_branch, "branch_id", "left")
        .select(
            "branch",
            F.coalesce(F.col("orders"), F.lit(0)).alias("orders"),
            F.coalesce(F.col("rejected"), F.lit(0)).alias("rejected"),
        )
        .withColumn("rejected_share", F.col("rejected").cast("double") / F.col("orders"))
    )


def reject_reason_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """Rows set aside per stage and reason (a row counts under each reason)."""
    parts = [
        df.select(F.lit(stage).alias("stage"), F.explode("reject_reasons").alias("reason"))
        for stage, df in stages.items()
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("stage", "reason").agg(F.count(F.lit(1)).alias("row_count"))


def load_reconciliation(counts: dict[str, DataFrame]) -> DataFrame:
    """One row of stage counts and whether they balance.

    ``counts`` maps feed_rows, quarantined, orders, facts and rejected_orders
    to the DataFrames they count; the counts are unioned and pivoted in one
    aggregation rather than joined.
    """
    parts = [df.select(F.lit(name).alias("stage")) for name, df in counts.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    one = union.agg(
        *[F.count_if(F.col("stage") == F.lit(name)).alias(name) for name in counts]
    )
    return one.select(
        "feed_rows",
        "quarantined",
        "orders",
        "facts",
        "rejected_orders",
        (
            (F.col("feed_rows") == F.col("quarantined") + F.col("orders"))
            & (F.col("orders") == F.col("facts") + F.col("rejected_orders"))
        ).alias("balanced"),
    )


def product_line_affinity(star: DataFrame) -> DataFrame:
    """Receipts that hold two product lines, and how much more often than chance (``lift``).

    Receipts with the same product lines are counted together first, so pairs are
    formed once for each combination of lines and not for each receipt.
    """
    receipts = star.groupBy("invoice").agg(F.array_sort(F.collect_set("productline")).alias("lines"))
    baskets = materialize(receipts.groupBy("lines").agg(F.count(F.lit(1)).alias("receipts")), "baskets")
    all_receipts = baskets.agg(F.sum("receipts")).first()[0] or 0
    lines = baskets.select("lines", "receipts", F.explode("lines").alias("line_a"))
    single = lines.groupBy("line_a").agg(F.sum("receipts").alias("receipts_a"))
    pairs = (
        lines.select("line_a", F.explode("lines").alias("line_b"), "receipts")
        .where(F.col("line_a") < F.col("line_b"))
        .groupBy("line_a", "line_b")
        .agg(F.sum("receipts").alias("receipts_both"))
    )
    other = single.select(F.col("line_a").alias("line_b"), F.col("receipts_a").alias("receipts_b"))
    by_chance = F.col("receipts_a").cast("double") * F.col("receipts_b")
    return pairs.join(single, "line_a").join(other, "line_b").select(
        "line_a",
        "line_b",
        "receipts_both",
        "receipts_a",
        "receipts_b",
        (F.col("receipts_both").cast("double") * F.lit(all_receipts) / by_chance).alias("lift"),
    )
