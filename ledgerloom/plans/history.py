"""The branch dimension with a history: a branch that moves keeps its earlier sales in the old city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import sales_price_exact
from ledgerloom.operators.keys import assign_dense_ids
from ledgerloom.sources.catalog import TableCatalog
from ledgerloom.sources.tables import materialize

DIMENSION = "history.dim_branch"
SALES = "history.sale"


def branch_days(sales: DataFrame) -> DataFrame:
    """City, sales and exact gross amount of every branch and sale day, with the first day of its period.

    The city is the one that most of the day's sales name, the smallest on a tie.
    """
    amount = F.sum(sales_price_exact(F.col("unitprice"), F.col("quantity"))).cast("decimal(38,2)")
    named = sales.groupBy("branch", F.to_date("dt").alias("day"), "city").agg(F.count("*").alias("sales"), amount.alias("gross"))
    most = F.min(F.struct((-F.col("sales")).alias("fewest"), "city"))["city"]
    days = named.groupBy("branch", "day").agg(most.alias("city"), F.sum("sales").alias("sales"), F.sum("gross").cast("decimal(38,2)").alias("gross"))
    # One row per branch and day is left, whatever the number of sales.
    in_turn = Window.partitionBy("branch").orderBy("day")
    moved = F.lag("city").over(in_turn).isNull() | (F.lag("city").over(in_turn) != F.col("city"))
    starts = days.withColumn("start", F.when(moved, F.col("day")))
    return starts.withColumn("valid_from", F.last("start", ignorenulls=True).over(in_turn)).drop("start")


def branch_periods(days: DataFrame) -> DataFrame:
    """One row for each run of sale days that a branch spends in one city, with its sales."""
    runs = days.groupBy("branch", "city", "valid_from").agg(F.sum("sales").alias("sales"), F.sum("gross").cast("decimal(38,2)").alias("gross"))
    following = F.lead("valid_from").over(Window.partitionBy("branch").orderBy("valid_from"))
    return runs.select("branch", "city", "valid_from", F.date_sub(following, 1).alias("valid_to"), "sales", "gross")


def load_branch_history(catalog: TableCatalog, sales: DataFrame) -> DataFrame:
    """Publish the dimension of periods and the sales keyed to them; returns the periods.

    Sales find their period by branch and day, so no ranges are compared.
    """
    days = materialize(branch_days(sales), "branch-days")
    periods = branch_periods(days)
    keyed = materialize(assign_dense_ids(periods, "id", ["branch", "valid_from"], rows=periods.count()), "branch-periods")
    of_day = days.select("branch", "day", "valid_from").join(keyed.select("branch", "valid_from", F.col("id").alias("branch_key")), ["branch", "valid_from"])
    run_id = catalog.new_run()
    catalog.write(run_id, DIMENSION, keyed.select("id", "branch", "city", "valid_from", "valid_to"))
    dated = sales.withColumn("day", F.to_date("dt")).join(of_day.drop("valid_from"), ["branch", "day"])
    catalog.write(run_id, SALES, dated.drop("branch", "city", "day"))
    catalog.publish(run_id)
    return keyed.drop("id")
