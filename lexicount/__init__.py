"""Word counting over large text collections on Apache Spark.

The building blocks of a counting run, in the order a run applies them::

    read_lines          text files -> one row per line
    read_skip_patterns  pattern files -> ordered distinct patterns
    split_lines         a text column -> one row per line piece
    fold_case           lowercase a text column
    strip_patterns      delete pattern matches, in order
    tokenize            one row per word
    word_pairs          (word, 1) per occurrence
    sum_counts          partial counts -> one total per word
    total_words         the token total
    sort_counts         words placed in partitions, each ordered by word
    write_counts        sorted word<TAB>count part files

``count_words`` runs split/fold/strip/tokenize/sum on any text column, and
``word_count_job`` is the whole folder-to-files run.
"""

from lexicount.operators.counting import count_words, sum_counts, total_words
from lexicount.operators.lines import fold_case, split_lines, strip_patterns
from lexicount.operators.sorting import sort_counts
from lexicount.operators.tokens import tokenize, word_pairs
from lexicount.plans.job import word_count_job
from lexicount.sources.patterns import read_skip_patterns

__all__ = [
    "count_words",
    "fold_case",
    "read_skip_patterns",
    "sort_counts",
    "split_lines",
    "strip_patterns",
    "tokenize",
    "total_words",
    "word_pairs",
]
