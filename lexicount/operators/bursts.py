"""Words that are suddenly frequent for some days: a two-state burst model.

On any day a word is either usual or bursting. A day gains by how much better
its count fits a share ``rise`` times the word's usual one, and every burst
costs ``price`` times the logarithm of the number of days. The best choice of
days is found by one walk over the days and one back, for many words at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words times days handled at once by a task.
CELLS = 1 << 20


def _best_days(gain: np.ndarray, price: float) -> np.ndarray:
    """Per row of ``gain``, the days with the greatest sum less ``price`` a run; the fewest days among equals."""
    rows, days = gain.shape
    stays, ends = np.zeros((2, rows, days), bool)
    usual, usual_days = np.zeros(rows), np.zeros(rows, int)
    burst, burst_days = np.full(rows, -np.inf), np.zeros(rows, int)
    better = lambda a, a_days, b, b_days: (a > b) | ((a == b) & (a_days < b_days))
    for day in range(days):
        ends[:, day] = end = better(burst, burst_days, usual, usual_days)
        stays[:, day] = stay = better(burst, burst_days, usual - price, usual_days)
        begun, begun_days = np.where(stay, burst, usual - price), np.where(stay, burst_days, usual_days)
        usual, usual_days = np.where(end, burst, usual), np.where(end, burst_days, usual_days)
        burst, burst_days = begun + gain[:, day], begun_days + 1
    chosen = np.zeros((rows, days), bool)
    bursting = better(burst, burst_days, usual, usual_days)
    for day in reversed(range(days)):
        chosen[:, day] = bursting
        bursting = np.where(bursting, stays[:, day], ends[:, day])
    return chosen


def find_bursts(daily: DataFrame, rise: float = 2.0, price: float = 1.0) -> DataFrame:
    """``word, first_day, last_day, cnt, weight`` of every burst in ``daily`` (``day, word, cnt``, one row for a day's word).

    ``weight`` is the sum of the burst's gains. Days without any word don't
    exist here, so a burst may span them. Words whose usual share is
    ``1 / rise`` or more cannot rise that far and have no bursts.
    """
    totals = sorted(daily.groupBy(F.unix_date("day").alias("day")).agg(F.sum("cnt").alias("cnt")).collect())  # a row a calendar day
    days, sizes = np.array([r.day for r in totals], np.int64), np.array([r.cnt for r in totals], np.float64)
    everything, cost = float(sizes.sum()), price * math.log(max(len(days), 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, CELLS // len(days))
        for whole in batches:
            for batch in (whole.slice(at, step) for at in range(0, len(whole), step)):
                found = batch.column("days")
                row = np.repeat(np.arange(len(batch)), found.value_lengths().to_numpy())
                counts = np.zeros((len(batch), len(days)))
                counts[row, np.searchsorted(days, found.flatten().field("day").to_numpy())] = found.flatten().field("cnt").to_numpy()
                share = counts.sum(axis=1, keepdims=True) / everything
                gain = counts * math.log(rise) + (sizes - counts) * np.log((1 - rise * share) / (1 - share))
                edges = np.diff(np.pad(_best_days(gain, cost), ((0, 0), (1, 1))).astype(np.int8), axis=1)
                (word, first), last = np.nonzero(edges == 1), np.nonzero(edges == -1)[1] - 1
                sums = [[float(values[w, a : b + 1].sum()) for w, a, b in zip(word, first, last)] for values in (counts, gain)]
                date = lambda at: pa.array(days[at].astype(np.int32)).cast(pa.date32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("word").take(pa.array(word)), date(first), date(last), pa.array(map(int, sums[0]), pa.int64()), pa.array(sums[1], pa.float64())],
                    names=["word", "first_day", "last_day", "cnt", "weight"],
                )

    by_word = daily.groupBy("word").agg(F.sum("cnt").alias("total"), F.collect_list(F.struct(F.unix_date("day").alias("day"), "cnt")).alias("days"))
    # No burst gains more than this for each of its words, so rarer words have none.
    able = by_word.where((F.col("total") * math.log(rise) >= cost) & (F.col("total") * rise < everything))
    return able.select("word", "days").mapInArrow(search, "word string, first_day date, last_day date, cnt long, weight double")
