"""Parquet tables in folders: materialize, publish and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.session import work_path


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used where several later steps read the same expensive result: the
    lineage is cut, column pruning still works on the written copy, and a
    lost executor cannot take the data with it.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` in one folder per partition value; a rerun replaces only
    the partitions it writes (dynamic partition overwrite).

    Adaptive execution splits a large value over several tasks, by its size.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
