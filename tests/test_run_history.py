"""Sessions of counting runs, compared with a walk through the runs in order."""

import random
from datetime import datetime, timedelta

import pytest

from lexicount.plans.run_history import run_sessions

SCHEMA = "user_name string, submitted_at timestamp, finished_at timestamp, state string, input_folder string"
START = datetime(2026, 3, 1)


def walk(rows, pause):
    """Sessions as ``(user, start, end, runs, unfinished, folders)``, found run by run."""
    open_sessions, found = {}, []
    for user, submitted, finished, state, folder in sorted((r for r in rows if r[0] is not None and r[1] is not None), key=lambda r: r[1]):
        user, end = user.strip(" ").lower(), max(submitted, finished or submitted)
        session = open_sessions.get(user)
        if session is None or submitted > session["end"] + pause:
            session = open_sessions[user] = {"user": user, "start": submitted, "end": end, "runs": 0, "unfinished": 0, "folders": set()}
            found.append(session)
        session["end"] = max(session["end"], end)
        session["runs"] += 1
        session["unfinished"] += state != "SUCCEEDED"
        session["folders"] |= {folder} - {None}
    return sorted((s["user"], s["start"], s["end"], s["runs"], s["unfinished"], len(s["folders"])) for s in found)


def sessions(spark, rows, minutes):
    return sorted(tuple(r) for r in run_sessions(spark.createDataFrame(rows, SCHEMA), minutes).collect())


def test_sessions_equal_a_walk(spark):
    # Runs made up for the test: long ones that outlast later ones, unfinished ones, ends before the start, repeated rows.
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        submitted = START + timedelta(minutes=rng.randrange(20_000))
        finished = rng.choice([None, submitted + timedelta(minutes=rng.choice([-5, 0, 3, 40, 300]))])
        rows.append((rng.choice(["ann", "Ann ", "bo", None]), submitted, finished, rng.choice(["SUCCEEDED", "FAILED", None]), rng.choice(["/a", "/b", None])))
    rows += rows[:20] + [("bo", None, START, "FAILED", "/a")]
    for minutes in (1, 30, 120):
        assert sessions(spark, rows, minutes) == walk(rows, timedelta(minutes=minutes))


def test_the_longest_pause_still_joins(spark):
    end = START + timedelta(minutes=10)
    rows = [("ann", START, end, "FAILED", "/a"), ("ann", end + timedelta(minutes=30), None, "SUCCEEDED", "/a")]
    assert [r[3] for r in sessions(spark, rows, 30)] == [2]
    assert [r[3] for r in sessions(spark, rows, 29)] == [1, 1]
    assert sessions(spark, [], 30) == []
    with pytest.raises(ValueError):
        sessions(spark, rows, 0)
