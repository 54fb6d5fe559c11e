"""A stored word-count table that grows by upserting the counts of new files.

Layout under the table's root folder:

``versions/<n>-<id>/``  Parquet ``word, cnt``: one full version of the table.
``ledger/``             Parquet ``file_id, version, version_path``: the files
                        each update took, appended in one commit per update.

The current version is the one named by the ledger's highest ``version``.
An update counts only lines of files absent from the ledger, merges them
into the current version (new words inserted, existing words increased),
writes the result as a new version, and then appends the ledger rows that
make it current.  A run that stops before the ledger commit leaves an
unreferenced version folder and changes nothing; running the update again
takes the same files once.  Updates of one table must run one at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.operators.counting import count_words, sum_counts
from lexicount.sources.text_files import path_exists

COUNT_SCHEMA = "word string, cnt bigint"
LEDGER_SCHEMA = "file_id bigint, version bigint, version_path string"


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/ledger"
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.parquet(path)


def current_version(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """The current version number and folder (0 and None for an empty table)."""
    latest = read_ledger(spark, root).agg(F.max(F.struct("version", "version_path")).alias("v")).collect()[0]["v"]
    if latest is None:
        return 0, None
    return latest["version"], latest["version_path"]


def read_count_table(spark: SparkSession, root: str) -> DataFrame:
    """The current ``word, cnt`` rows of the table."""
    _, path = current_version(spark, root)
    if path is None:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return spark.read.parquet(path)


def upsert_file_counts(
    spark: SparkSession, root: str, lines: DataFrame, column: str = "line", files: DataFrame | None = None
) -> int:
    """Add the plain word counts of ``lines`` (with ``file_id``) from files not yet taken.

    ``files`` names the landed files (``file_id``), those without lines too;
    by default the files that have lines. Returns the number of files this
    update took (0 leaves the table as it is).
    """
    version, path = current_version(spark, root)
    taken = read_ledger(spark, root).select("file_id")
    landed = (lines if files is None else files).select("file_id").distinct().join(taken, "file_id", "left_anti")
    took = landed.count()
    if not took:
        return 0
    fresh = lines.join(taken, "file_id", "left_anti")
    new_version = version + 1
    new_path = f"{root}/versions/{new_version}-{uuid.uuid4().hex}"
    current = spark.read.parquet(path) if path else spark.createDataFrame([], COUNT_SCHEMA)
    added = count_words(fresh, column)
    sum_counts(current.unionByName(added)).write.mode("errorifexists").parquet(new_path)
    ledger_rows = landed.select(
        "file_id", F.lit(new_version).cast("long").alias("version"), F.lit(new_path).alias("version_path")
    )
    # One file, so that the whole update becomes current at once; it holds a short row for each new file.
    ledger_rows.coalesce(1).write.mode("append").parquet(f"{root}/ledger")
    return took
