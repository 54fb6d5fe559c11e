"""Reporting runs that don't finish in time, from a stream of their start and end notices.

Notices arrive in time order, so the newest one is the clock. A run is overdue
once the clock has passed its due time and no end came by then. Each
micro-batch joins the runs still watched with its notices and writes two small
tables, the runs to watch from then on and the reports. A ledger row makes both
current at once, so a batch that runs again after a stop changes nothing.

Layout under the root folder: ``batches/<id>-<random>/{watched,reports}`` and
``ledger/`` with ``batch, path, clock_us``.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.sources.tables import read_table
from lexicount.sources.text_files import path_exists

RUN = ["run_log", "run_id"]
WATCHED_SCHEMA = "run_log string, run_id long, started_us long, ended_us long, reported boolean"
REPORT_SCHEMA = "run_log string, run_id long, due_at timestamp"
LEDGER_SCHEMA = "batch long, path string, clock_us long"


def run_notices(spark: SparkSession, tables_dir: str, run_logs=("job_runs", "trial_runs")) -> DataFrame:
    """``run_log, run_id, ends, at``: a start notice of every logged run, and an end notice of every finished one."""
    notice = lambda ends, at: F.struct(F.lit(ends).alias("ends"), F.col(at).alias("at"))
    both = F.explode(F.array(notice(False, "submitted_at"), notice(True, "finished_at")))
    logs = [read_table(spark, tables_dir, name).select(F.lit(name).alias("run_log"), "run_id", both.alias("notice")) for name in run_logs]
    notices = logs[0]
    for log in logs[1:]:
        notices = notices.unionByName(log)
    return notices.select(*RUN, "notice.ends", "notice.at").where("at IS NOT NULL")


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{root}/ledger") if path_exists(spark, f"{root}/ledger") else spark.createDataFrame([], LEDGER_SCHEMA)


def _take_notices(notices: DataFrame, batch: int, root: str, limit_us: int) -> None:
    spark = notices.sparkSession
    last = _ledger(spark, root).orderBy(F.desc("batch")).first()
    newest = notices.agg(F.max(F.unix_micros("at"))).first()[0]
    if newest is None or (last and last.batch >= batch):
        return
    clock = max(newest, last.clock_us) if last else newest
    watched = spark.read.schema(WATCHED_SCHEMA).parquet(f"{last.path}/watched") if last else spark.createDataFrame([], WATCHED_SCHEMA)
    at = F.unix_micros("at")
    fresh = notices.select(*RUN, F.when(~F.col("ends"), at).alias("started_us"), F.when(F.col("ends"), at).alias("ended_us"), F.lit(False).alias("reported"))
    runs = watched.unionByName(fresh).groupBy(*RUN).agg(F.min("started_us").alias("started_us"), F.min("ended_us").alias("ended_us"), F.max("reported").alias("reported"))
    due = F.col("started_us") + limit_us
    overdue = ~F.col("reported") & (due < clock) & (F.col("ended_us").isNull() | (F.col("ended_us") > due))
    runs = runs.withColumn("overdue", F.coalesce(overdue, F.lit(False)))

    path = f"{root}/batches/{batch}-{uuid.uuid4().hex}"
    runs.where("overdue").select(*RUN, F.timestamp_micros(due).alias("due_at")).write.parquet(f"{path}/reports")
    # A run with both notices is settled. A reported one is watched until its end, which would otherwise wait for a start.
    open_runs = runs.where("started_us IS NULL OR ended_us IS NULL")
    open_runs.select(*RUN, "started_us", "ended_us", (F.col("reported") | F.col("overdue")).alias("reported")).write.parquet(f"{path}/watched")
    spark.createDataFrame([(batch, path, clock)], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/ledger")


def watch_runs(notices: DataFrame, root: str, checkpoint: str, limit: timedelta = timedelta(minutes=30)) -> None:
    """Take the notices that have arrived on the stream ``notices`` and add reports of overdue runs to ``root``.

    The next call with the same folders goes on from there.
    """
    limit_us = limit // timedelta(microseconds=1)
    take = lambda batch, number: _take_notices(batch, number, root, limit_us)
    notices.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_overdue_runs(spark: SparkSession, root: str) -> DataFrame:
    """``run_log, run_id, due_at`` of every run reported so far."""
    paths = [f"{r.path}/reports" for r in _ledger(spark, root).select("path").collect()]  # a path a micro-batch
    return spark.read.schema(REPORT_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], REPORT_SCHEMA)
