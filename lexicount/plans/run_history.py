"""Who keeps the cluster busy with counting runs, and when.

People submit runs in bursts: a run fails, its skip files are mended, it is
submitted again.  Grouping such runs shows how long a piece of work took and
how many attempts it needed, which single runs don't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.sources.tables import read_table

#: Longest pause, in minutes, between the end of one run and the next submission within a session.
PAUSE_MINUTES = 24 * 60


def run_sessions(runs: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``user, started_at, ended_at, runs, unfinished, folders`` of every stretch of work of each user.

    A run joins a session if it is submitted while one of the session's runs
    goes on, or at most ``pause_minutes`` after the last of them ended.  A run
    without a later end counts as ended when it was submitted.  User names
    that differ only in case or outer blanks are one user; runs without a
    submission time or user belong to no session.  ``unfinished`` counts the
    runs that did not succeed, ``folders`` the input folders.
    """
    if pause_minutes < 1:
        raise ValueError("pause_minutes must be 1 or more: session windows without length are dropped")
    ended = F.greatest("submitted_at", "finished_at")
    taken = F.unix_micros(ended) - F.unix_micros("submitted_at")
    seconds = (taken / 1_000_000 + 60 * pause_minutes).cast("decimal(18,6)")
    known = runs.select(
        F.lower(F.trim("user_name")).alias("user"), "submitted_at", ended.alias("ended"), "state", "input_folder",
        F.make_interval(secs=seconds).alias("reach"),
    ).where("user IS NOT NULL AND submitted_at IS NOT NULL")
    return (
        known.groupBy("user", F.session_window("submitted_at", F.col("reach")))
        .agg(
            F.min("submitted_at").alias("started_at"),
            F.max("ended").alias("ended_at"),
            F.count(F.lit(1)).alias("runs"),
            F.count_if(~F.col("state").eqNullSafe("SUCCEEDED")).alias("unfinished"),
            F.size(F.collect_set("input_folder")).cast("long").alias("folders"),
        )
        .drop("session_window")
    )


def user_run_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sessions of everybody who submitted counting runs."""
    return run_sessions(read_table(spark, tables_dir, "job_runs"))


# The same sessions in DuckDB SQL: a run starts one if it comes too late after all earlier runs of its user.
USER_RUN_SESSIONS_SQL = """
WITH runs AS (
  SELECT lower(trim(user_name, ' ')) AS "user", submitted_at, greatest(submitted_at, finished_at) AS ended, state, input_folder, run_id
  FROM job_runs
),
starts AS (
  SELECT *, coalesce(submitted_at > max(ended) OVER earlier + INTERVAL 1 DAY, true)::INT AS is_first
  FROM runs WINDOW earlier AS (PARTITION BY "user" ORDER BY submitted_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
numbered AS (
  SELECT *, sum(is_first) OVER (PARTITION BY "user" ORDER BY submitted_at, run_id ROWS UNBOUNDED PRECEDING) AS session FROM starts
)
SELECT "user", min(submitted_at) AS started_at, max(ended) AS ended_at, count(*) AS runs,
       count(*) FILTER (state IS DISTINCT FROM 'SUCCEEDED') AS unfinished, count(DISTINCT input_folder) AS folders
FROM numbered GROUP BY "user", session
"""
