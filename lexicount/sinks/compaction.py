"""Rewriting folders of many small text files as few large plain ones.

Small and compressed files make a word count start slowly: each costs a
listing entry and a task of its own, and a large ``.gz`` file can't be divided
between tasks.  The new files hold the same lines, as plain text that any
number of tasks can share.

Layout below the target: ``files/key=<key>/`` holds the new files of one
folder, and the table ``folders`` names each folder's key.  That table is
written last, after the lines in the new files were compared with those in the
old ones, so a target without it is not complete.  The old files are never
touched; whoever owns them can remove them once the table is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.sources.scratch import stored
from lexicount.sources.text_files import path_exists, plain_path, read_lines

#: Bytes of text in a new file, by default.
FILE_BYTES = 128 * 1024 * 1024

BYTE_ORDER_MARK = "﻿"


class LinesDifferError(RuntimeError):
    """The new files don't hold the lines of the old ones, so they were not committed."""


def folder_contents(lines: DataFrame, folder: str) -> DataFrame:
    """``folder, files, lines, bytes, digest`` of ``lines`` (``folder, file, line``).

    ``digest`` adds up the hashes of all lines: it stays the same in any order
    of lines, and changes if one is lost, altered or repeated.
    """
    per_file = lines.groupBy(folder, "file").agg(
        F.count("line").alias("lines"),
        F.sum(F.octet_length("line") + F.lit(1).cast("long")).alias("bytes"),
        F.sum(F.xxhash64("line").cast("decimal(20,0)")).alias("digest"),
    )
    return per_file.groupBy(folder).agg(
        F.count("file").alias("files"), *[F.sum(c).alias(c) for c in ("lines", "bytes")], F.sum("digest").cast("decimal(38,0)").alias("digest")
    )


def write_large_files(lines: DataFrame, contents: DataFrame, path: str, file_bytes: int) -> None:
    """Write ``lines`` below ``path``, each folder as one file for every ``file_bytes`` of its text.

    A folder's lines are dealt over its files by a hash of their place, so a
    folder that holds most of the text is written by many tasks.  The files of
    one folder go to different tasks, as a task writes one file a folder.
    Lines keep their order within each file.
    """
    spark = lines.sparkSession
    total = contents.agg(F.coalesce(F.sum("bytes"), F.lit(0))).collect()[0][0]
    tasks = max(-(-total // file_bytes), spark.sparkContext.defaultParallelism)
    # One row for each folder that the caller named, so this side is small.
    plan = F.broadcast(contents.select("folder", "key", F.ceil(F.col("bytes") / file_bytes).alias("parts")))
    part = F.pmod(F.xxhash64("file", "place"), F.col("parts"))
    dealt = (
        lines.withColumn("place", F.monotonically_increasing_id())
        .join(plan, "folder")
        .select("key", "place", "line", F.pmod(F.xxhash64("key") % tasks + part, F.lit(tasks)).cast("int").alias("task"))
        .repartitionById(tasks, "task")
    )
    # Readers drop one byte-order mark at the start of a file: a first line that begins with one needs another.
    first = F.row_number().over(Window.partitionBy("key", "task").orderBy("place")) == 1
    marked = F.when(first & F.col("line").startswith(BYTE_ORDER_MARK), F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line"))
    (
        dealt.withColumn("value", marked)
        .sortWithinPartitions("key", "task", "place")
        .select("key", "value")
        .write.partitionBy("key").option("compression", "none").text(path)
    )


def _new_lines(spark: SparkSession, target: str) -> DataFrame:
    """``key, file, line`` of the new files below ``target``."""
    text = spark.read.text(f"{target}/files")
    key = F.col("key") if "key" in text.columns else F.lit(None).cast("string")  # no folder had lines
    return text.select(key.alias("key"), F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def compact_folders(spark: SparkSession, paths, target: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the text of the folders ``paths`` anew below ``target``, in files of about ``file_bytes``.

    Reads what a word count of each folder reads: its visible files, without
    subfolders.  Returns the committed table ``folder, key, old_files,
    new_files, lines``, with ``folder`` as an absolute path without its file
    system.  A folder without lines has no row.  Fails with
    ``FileExistsError`` if ``target`` exists, and with ``LinesDifferError``,
    leaving the target without its table, if any folder's lines changed on the
    way, as when files arrive meanwhile.
    """
    if path_exists(spark, target):
        raise FileExistsError(target)
    old = read_lines(spark, paths, with_file=True)
    old = old.select(F.regexp_replace(plain_path(F.col("file")), "/[^/]*$", "").alias("folder"), "file", "line")
    key = F.concat(F.lit("f"), F.substring(F.sha2("folder", 256), 1, 32))  # the letter keeps readers from taking it for a number
    before = stored(folder_contents(old, "folder").withColumn("key", key), "folder-contents")
    write_large_files(old, before, f"{target}/files", file_bytes)
    after = folder_contents(_new_lines(spark, target), "key").select("key", *[F.col(c).alias(f"new_{c}") for c in ("files", "lines", "digest")])
    both = stored(before.join(after, "key", "full_outer"), "compared-folders")
    changed = both.where("not (lines <=> new_lines and digest <=> new_digest)").select("folder").limit(5).collect()
    if changed:
        raise LinesDifferError(f"lines changed in {', '.join(str(r.folder) for r in changed)}")
    both.select("folder", "key", F.col("files").alias("old_files"), "new_files", "lines").write.parquet(f"{target}/folders")
    return spark.read.parquet(f"{target}/folders")


def read_compacted(spark: SparkSession, target: str) -> DataFrame:
    """``folder, line`` of every folder rewritten below ``target``; fails if that was never committed."""
    folders = spark.read.parquet(f"{target}/folders").select("folder", "key")
    return _new_lines(spark, target).join(F.broadcast(folders), "key").select("folder", "line")
