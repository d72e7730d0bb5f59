"""Edits of the normalized store that keep its references intact.

Deleting a city is refused while a branch refers to it (restrict), and
changing city keys rewrites every branch that refers to them (cascade).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.integrity import delete_restrict, update_cascade
from ledgerloom.operators.keys import next_free_id


def add_city(city: DataFrame, name: str) -> DataFrame:
    """``city`` plus one new label keyed with the next free id."""
    spark = city.sparkSession
    row = spark.createDataFrame([(next_free_id(city, "city_id"), name)], "city_id long, city string")
    return city.unionByName(row)


def delete_cities(
    city: DataFrame, branch: DataFrame, request: str, names: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply one delete request; returns (report rows, city table afterwards).

    The request is refused whole when any asked city still has a branch; a
    refused request leaves the city table unchanged.
    """
    asked = city.join(names.select("city").distinct(), "city")
    blockers, remaining = delete_restrict(city, "city_id", asked, [(branch, "city_id")])
    report = asked.join(blockers, "city_id").select(
        F.lit(request).alias("request"), "city", F.col("blocking").alias("blocking_branches")
    )
    refused = F.max("blocking_branches").over(Window.partitionBy("request")) > 0
    report = report.withColumn(
        "outcome", F.when(refused, F.lit("refused")).otherwise(F.lit("deleted"))
    )
    return report, remaining


def delete_city_requests(spark: SparkSession, city: DataFrame, branch: DataFrame) -> DataFrame:
    """Add 'Unused Town', then R1: delete every city, then R2: delete 'Unused Town'."""
    current = add_city(city, "Unused Town")
    r1, current = delete_cities(current, branch, "R1", current.select("city"))
    unused = spark.createDataFrame([("Unused Town",)], "city string")
    r2, current = delete_cities(current, branch, "R2", unused)
    return r1.unionByName(r2)


def cascade_city_keys(city: DataFrame, branch: DataFrame, offset: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Send every city_id c to c + offset in the city table and in all branches."""
    mapping = city.select(F.col("city_id").alias("old_id"), (F.col("city_id") + offset).alias("new_id"))
    new_city = update_cascade(city, "city_id", mapping)
    new_branch = update_cascade(branch, "city_id", mapping)
    return new_city, new_branch
