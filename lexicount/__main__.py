"""Run the counting job from the command line.

    python -m lexicount IN OUT [--skip FILE]... [--case-insensitive] [--parts N]
    spark-submit --py-files lexicount.zip lexicount/__main__.py IN OUT [...]

IN is a folder of text files, OUT a folder that must not exist yet.  Each
``--skip`` names a pattern file; they apply in the order given.  The run's
counters are printed as one line of JSON.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from lexicount.plans.job import word_count_job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lexicount", description="Count the words of a folder of text files.")
    parser.add_argument("input", help="folder of text files to count")
    parser.add_argument("output", help="folder to write; must not exist")
    parser.add_argument("--skip", action="append", default=[], help="pattern file, repeatable, applied in order")
    parser.add_argument("--case-insensitive", action="store_true", help="lowercase lines before counting")
    parser.add_argument("--parts", type=int, default=None, help="number of part files (default: by data size)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("lexicount").getOrCreate()
    report = word_count_job(
        spark, args.input, args.output, not args.case_insensitive, args.skip, args.parts
    )
    print(json.dumps(report.__dict__))
    return 0


if __name__ == "__main__":
    sys.exit(main())
