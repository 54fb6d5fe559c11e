"""Per-day word counts of landing files, dropping files that land too late.

Files arrive in the order they land in the lake.  A file's event time is
when it was written (``modified_at``) and its lines count toward that UTC
day.  When a file lands, the watermark is the latest event time among the
files that landed strictly earlier, minus the allowed lateness; a file whose
day ends at or before the watermark is late and is dropped whole.

As only earlier landings count, a file's decision never changes once it has
landed.  It is worked out from the file listing alone: the newest event time
of each landing hour, a running maximum over the hours, and the earlier files
of the same hour.  The lines are then streamed once and joined to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.operators.tokens import tokenize
from lexicount.streaming.count_sink import read_stream_counts, start_count_stream

HOUR_US, DAY_US = 3_600_000_000, 86_400_000_000


def late_file_decisions(listing: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """``file_id, window_start_us, late, watermark_us`` of every row of ``listing`` (``file_id, modified_at, landed_at``)."""
    landed = listing.select("file_id", F.unix_micros("modified_at").alias("modified_us"), F.unix_micros("landed_at").alias("landed_us"))
    landed = landed.withColumn("hour", F.floor(F.col("landed_us") / HOUR_US))
    hours = landed.groupBy("hour").agg(F.max("modified_us").alias("newest"))  # a row for each hour with landings
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier_hours = hours.select("hour", F.max("newest").over(before).alias("earlier"))
    same_hour = Window.partitionBy("hour").orderBy("landed_us").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.greatest("earlier", F.max("modified_us").over(same_hour))
    start = F.floor(F.col("modified_us") / DAY_US) * DAY_US
    watermark = F.col("latest") - lateness_hours * HOUR_US
    return landed.join(earlier_hours, "hour").withColumn("latest", latest).select(
        "file_id", start.alias("window_start_us"), F.coalesce(start + DAY_US <= watermark, F.lit(False)).alias("late"), watermark.alias("watermark_us")
    )


def daily_words(decisions: DataFrame, lines: DataFrame) -> DataFrame:
    """Streaming ``window_start_us, word, cnt``: each token of arriving ``lines`` of kept files, as a count of one.

    ``lines`` (``file_id, line``) is a stream; ``decisions`` comes from
    ``late_file_decisions`` and covers the files whose lines arrive.
    Days are keyed by their start in microseconds since the epoch, which is
    independent of any session time zone.
    """
    kept = decisions.where(~F.col("late")).select("file_id", "window_start_us")
    words = tokenize(lines.join(kept, "file_id"), "line", keep=["window_start_us"])
    return words.select("window_start_us", "word", F.lit(1).cast("long").alias("cnt"))


def stream_daily_counts(decisions: DataFrame, lines: DataFrame, table_root: str, checkpoint: str):
    """Add the words of arriving lines to the counts per day at ``table_root`` until caught up."""
    query = start_count_stream(daily_words(decisions, lines), table_root, checkpoint)
    query.awaitTermination()
    return query


def read_daily_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """Current ``window_start, word, cnt`` rows written by ``stream_daily_counts``."""
    counts = read_stream_counts(spark, table_root, "window_start_us bigint, word string, cnt bigint")
    return counts.select(F.timestamp_micros("window_start_us").alias("window_start"), "word", "cnt")


def dropped_files(decisions: DataFrame) -> DataFrame:
    """``files, dropped``: how many files have landed and how many of them were late."""
    return decisions.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum(F.col("late").cast("long")), F.lit(0)).alias("dropped"))
