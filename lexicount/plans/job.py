"""The counting job: a folder of text files in, sorted ``word<TAB>count`` files out.

This is the whole file-to-file run: read the visible files directly inside
one input folder, lowercase each line unless the run is case sensitive,
delete the skip files' patterns in order, split into words, sum per word,
and write part files ordered by word with a ``_SUCCESS`` marker.  It reports
the counters a run prints: lines read, tokens emitted and words written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from lexicount.operators.counting import count_words
from lexicount.sinks.count_files import read_counts, write_counts
from lexicount.sources.patterns import collect_patterns, read_skip_patterns
from lexicount.sources.tables import spread
from lexicount.sources.text_files import path_exists, read_lines


class OutputExistsError(FileExistsError):
    """The output folder of a run already exists; nothing was written."""


@dataclass(frozen=True)
class JobReport:
    """Counters of one run."""

    input_lines: int
    input_words: int
    output_words: int


def word_count_job(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    case_sensitive: bool = True,
    skip_files=(),
    num_partitions: int | None = None,
) -> JobReport:
    """Count the words of ``input_folder`` into ``output_folder``.

    Fails before reading anything if ``output_folder`` exists, or if a skip
    file is missing, hidden or holds an invalid pattern.  Part files are
    committed together; a failed run leaves no ``_SUCCESS`` marker and no
    committed part.  Every part file is ordered by the UTF-8 bytes of its
    words.  By default words are range-partitioned over many part files,
    so a large vocabulary is sorted and written by many tasks and the parts,
    taken in name order, form one total order; ``num_partitions=1`` writes a
    single part file.
    """
    if path_exists(spark, output_folder):
        raise OutputExistsError(output_folder)
    patterns = collect_patterns(read_skip_patterns(spark, list(skip_files)))
    observed = Observation("input")
    lines = read_lines(spark, input_folder).observe(observed, F.count(F.lit(1)).alias("input_lines"))
    counts = count_words(spread(lines), "line", case_sensitive, patterns)
    write_counts(counts, output_folder, num_partitions, by_range=True)
    written = read_counts(spark, output_folder).agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).alias("input_words"), F.count(F.lit(1)).alias("output_words")
    ).collect()[0]
    return JobReport(
        input_lines=_observed_lines(observed, spark, input_folder),
        input_words=written["input_words"],
        output_words=written["output_words"],
    )


def _observed_lines(observed: Observation, spark: SparkSession, input_folder: str) -> int:
    """Lines counted while the job ran; counted again only if the run read none."""
    try:
        return int(observed.get.get("input_lines", 0))
    except Exception:
        return read_lines(spark, input_folder).count()
