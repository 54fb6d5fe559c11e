"""Overdue runs are reported once, however their notices are cut into batches and whatever stops in between."""

import os
from datetime import datetime, timedelta, timezone

import pytest

from lexicount.streaming import overdue_runs

START = datetime(2024, 5, 1, tzinfo=timezone.utc)
# Runs made up for the test: minutes of start and end.
RUNS = {1: (0, 10), 2: (1, 31), 3: (2, 33), 4: (3, None), 5: (20, 15), 6: (30, 200), 7: (170, None), 8: (171, None), 9: (172, 201)}
OVERDUE = {3: 32, 4: 33, 6: 60, 7: 200}


@pytest.mark.parametrize("size", [2, 100])
def test_each_overdue_run_is_reported_once(spark, scratch, size):
    notices = sorted((minute, ends, run) for run, times in RUNS.items() for ends, minute in enumerate(times) if minute is not None)
    batches = [notices[at : at + size] for at in range(0, len(notices), size)]
    schema, source = "run_log string, run_id long, ends boolean, at timestamp", os.path.join(scratch, "notices")
    root, checkpoint = os.path.join(scratch, "overdue"), os.path.join(scratch, "checkpoint")
    for number, batch in enumerate(batches):
        rows = [("job_runs", run, bool(ends), START + timedelta(minutes=minute)) for minute, ends, run in batch]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        overdue_runs.watch_runs(spark.readStream.schema(schema).parquet(source), root, checkpoint)
        clock = batch[-1][0]
        got = sorted((r.run_id, r.due_at.timestamp()) for r in overdue_runs.read_overdue_runs(spark, root).collect())
        assert got == [(run, (START + timedelta(minutes=due)).timestamp()) for run, due in OVERDUE.items() if due < clock]
    overdue_runs._take_notices(spark.createDataFrame(rows, schema), number, root, 30 * 60_000_000)  # a batch that runs again
    assert overdue_runs.read_overdue_runs(spark, root).count() == len(got)
