"""Reading the lake's Parquet tables and spreading small inputs over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-spread an input that arrives in fewer partitions than the cluster has cores.

    A file stored as one or a few row groups is read by one or a few tasks,
    leaving the other cores idle through the expensive text work.  When the
    scan yields fewer partitions than ``spark.default.parallelism`` the rows
    are hash-partitioned on ``keys`` (which should be nearly unique) across
    that many partitions.  A large input already has many more splits than
    cores and is left alone, so no shuffle is added where it would cost more
    than it saves.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    if keys:
        return df.repartition(cores, *keys)
    return df.repartition(cores)
