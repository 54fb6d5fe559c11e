"""Fresh folders for intermediate and output files, on the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting for removing shuffle files when the query that wrote them ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    That setting names storage every executor can reach, so checkpoints,
    staged inputs and job outputs written below it survive the loss of any
    one machine.  It must be set.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name shared storage")
    return path.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A path below the shared folder that no earlier call has used."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, for results that a job reads more than once.

    Losing an executor later costs a new read, never a recomputation. What was
    shuffled on the way is dropped from local disks at once, or else a job of
    many passes would hold the shuffles of all of them until it ends.
    """
    spark = df.sparkSession
    path = fresh_path(spark, label)
    kept = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if kept is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, kept)
    return spark.read.schema(df.schema).parquet(path)
