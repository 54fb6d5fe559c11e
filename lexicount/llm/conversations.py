"""Repairing the structure of conversations: lost, doubled, blank and wrongly attributed turns.

A sound conversation may open with a system turn, then user and assistant
take turns, and the assistant has the last word. The cheapest edits that make
a conversation sound are found by divide and conquer in linear space: costs
of the first half by the state it ends in, and of the second half by the state
it starts in, show the state in which the best repair passes the middle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lexicount.llm.common import named

#: What the last kept turn was: none yet, system, user or assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ["", "system", "user", "assistant"]
#: The state after a turn of each kind, by the state before it.
_KEPT = {"s": {NONE: SYSTEM}, "u": {NONE: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The state after the one turn of user or assistant that can follow.
_NEXT = [USER, USER, ASSISTANT, USER]
#: Insertions that end a conversation well, by the state it would end in.
_CLOSING = ["", "II", "I", ""]
#: Costs of edits: keep, give another role, delete, insert; and of keeping a truncated text.
_COST = {"K": 0, "R": 2, "D": 3, "I": 2}
_TRUNCATED = 1
#: Characters that leave a text blank.
_SPACE = " \t\n\x0b\x0c\r"
_NEVER = 1 << 60


def _moves(code: int) -> list[list[tuple[int, str] | None]]:
    """The cheapest edits, by state before and after, that deal with one turn, insertions before it included."""
    role, truncated, lost = "sua "[code % 4], code // 4 == 1, code == 8
    table: list[list[tuple[int, str] | None]] = []
    for before in range(4):
        best: list[tuple[int, str] | None] = [None] * 4
        state = before
        for inserted in range(3):
            options = [("D", state)]
            if not lost:
                options += [("R", _NEXT[state])] + ([("K", _KEPT[role][state])] if state in _KEPT.get(role, {}) else [])
            for edit, after in options:
                option = (_COST["I"] * inserted + _COST[edit] + (_TRUNCATED if truncated and edit != "D" else 0), "I" * inserted + edit)
                best[after] = min(option, best[after] or option)
            state = _NEXT[state]
        table.append(best)
    return table


#: Moves of a turn by its code: its role's place in "sua ", 4 more if truncated; 8 must be deleted.
_MOVES = [_moves(c) for c in range(9)]


def _forward(codes: bytes, start: int) -> list[tuple[int, int]]:
    """For each state after the turns: the least cost to reach it, and the rank of its edits among those of all states in ASCII order."""
    ends = [(_NEVER, s) for s in range(4)]
    ends[start] = (0, start)
    for code in codes:
        moves = _MOVES[code]
        found = [min((ends[b][0] + m[0], ends[b][1], m[1]) if (m := moves[b][a]) else (_NEVER, b, "") for b in range(4)) for a in range(4)]
        order = sorted(range(4), key=lambda a: found[a][1:])  # edits of one state never begin those of another
        ends = [(found[a][0], order.index(a)) for a in range(4)]
    return ends


def _backward(codes: bytes, ends: tuple[int, ...]) -> list[int]:
    """For each state before the turns: the least cost from it to the costs given for the states after them."""
    costs = list(ends)
    for code in reversed(codes):
        costs = [min((m[0] + c for m, c in zip(row, costs) if m), default=_NEVER) for row in _MOVES[code]]
    return costs


def _edits(codes: bytes, start: int, ends: tuple[int, ...]) -> tuple[str, int]:
    """The cheapest edits of the turns, the ASCII-least of equal ones, and the state after them."""
    if len(codes) == 1:
        _, letters, after = min((m[0] + ends[a], m[1], a) for a, m in enumerate(_MOVES[codes[0]][start]) if m)
        return letters, after
    half = len(codes) // 2
    before, after = _forward(codes[:half], start), _backward(codes[half:], ends)
    crossing = min(range(4), key=lambda s: (before[s][0] + after[s], before[s][1]))
    first, state = _edits(codes[:half], start, tuple(0 if s == crossing else _NEVER for s in range(4)))
    second, state = _edits(codes[half:], state, ends)
    return first + second, state


def repair_edits(codes: bytes) -> str:
    """The edits that make a conversation sound: keep K, give another role R, delete D, insert I."""
    return _short(codes) if len(codes) <= 16 else _repair(codes)


def _repair(codes: bytes) -> str:
    if not codes:
        return ""
    edits, state = _edits(codes, NONE, tuple(_COST["I"] * len(c) for c in _CLOSING))
    return edits + _CLOSING[state]


_short = lru_cache(100_000)(_repair)  # short conversations are much alike

_REPAIR = StructType([*(StructField(n, LongType()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), StructField("audit", StringType())])


def _turns(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns under fixed names; a missing role or text counts as one space. The digest stands for the text where only its place matters."""
    known = lambda c: F.coalesce(named(c).cast("string"), F.lit(" "))
    return df.select(named(conversation).alias("conversation"), named(turn).cast("long").alias("turn"), known(role).alias("role"), known(text).alias("text")).withColumn("digest", F.md5("text"))


_ORDER = ["conversation", "turn", "role", "digest"]


def plan_repairs(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Per conversation: its faults, and the cheapest edits (``audit``) that repair it.

    Turns stand in the order of their numbers (missing ones first), equal
    numbers by role and a digest of the text. ``gaps`` are missing numbers. A
    turn is ``blank``, or a ``duplicate`` of role and text of an earlier one,
    or ``truncated`` if its text ends without a full stop, question or
    exclamation mark. ``illegal`` counts neighbours whose roles may not follow
    one another. Equal turns are counted together before anything is
    shuffled, and no text is; a task holds one byte for each turn of the
    conversation that it reads.
    """
    turns = _turns(df, conversation, turn, role, text)
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    equal = turns.select(*_ORDER, last.alias("last")).groupBy(*_ORDER).agg(F.count("*").alias("copies"), F.first("last").alias("last"))
    first = equal.groupBy(*(F.col(c).alias(f"{c}_") for c in ("conversation", "role", "digest"))).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("places")).where("places > 1")
    marked = equal.join(first, F.col("conversation").eqNullSafe(F.col("conversation_")) & (F.col("role") == F.col("role_")) & (F.col("digest") == F.col("digest_")), "left")
    rows = marked.select(*_ORDER, "copies", "last", (F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))).alias("later"))
    schema = StructType([turns.schema["conversation"], *_REPAIR.fields])

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current = [], None
        for batch in batches:
            for key, number, who, copies, end, later in zip(*(batch.column(n).to_pylist() for n in ("conversation", "turn", "role", "copies", "last", "later"))):
                if current is None or key != current.key:
                    if current is not None:
                        done.append(current.result())
                    current = _Conversation(key)
                current.add(number, who[:1], copies, end, later)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=to_arrow)
                done = []
        if current is not None:
            yield pa.RecordBatch.from_pylist([current.result()], schema=to_arrow)

    to_arrow = _arrow_schema(schema)
    return rows.repartition("conversation").sortWithinPartitions(*_ORDER).mapInArrow(plan, schema)


def _arrow_schema(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


class _Conversation:
    """What is known of a conversation while its turns pass by in order."""

    def __init__(self, key: object):
        self.key, self.codes, self.before = key, bytearray(), None
        self.low = self.high = None
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, number: int | None, initial: str, copies: int, end: str, later: bool) -> None:
        if number is not None and number != self.high:
            self.low, self.high, self.numbers = number if self.low is None else self.low, number, self.numbers + 1
        pairs = [(self.before + initial, 1)] if self.before is not None else []
        self.illegal += sum(n for pair, n in [*pairs, (initial * 2, copies - 1)] if pair not in ("su", "ua", "au"))
        self.before = initial
        lost = copies if later or not end else copies - 1
        if not end:
            self.blank += copies
        else:
            self.duplicate += lost
        if lost < copies:
            open_end = end not in ".!?"
            self.truncated += open_end
            self.codes.append(("sua".find(initial) if initial else -1) % 4 + 4 * open_end)
        self.codes += b"\x08" * lost

    def result(self) -> dict:
        audit, kept = repair_edits(bytes(self.codes)), iter(self.codes)
        cost = sum(_COST[e] + (_TRUNCATED if e != "I" and 4 <= next(kept) < 8 and e != "D" else 0) for e in audit)
        gaps = self.high - self.low + 1 - self.numbers if self.numbers else 0
        return {"conversation": self.key, "gaps": gaps, "blank": self.blank, "duplicate": self.duplicate, "truncated": self.truncated, "illegal": self.illegal, "cost": cost, "audit": audit}


_REPAIRED = StructType([StructField("edit", StringType()), StructField("turn", LongType()), StructField("role", StringType()), StructField("text", StringType())])


def repair_turns(df: DataFrame, plans: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns of the repaired conversations, in order: ``conversation``, ``edit`` (K, R or I), ``turn``, ``role`` and ``text``.

    Inserted turns have no number and an empty text. The edits of
    ``plan_repairs`` travel ahead of the turns in one shuffle, so texts pass
    one by one; a conversation stays in one partition, and its turns in order.
    """
    turns = _turns(df, conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    both = turns.unionByName(plans.select("conversation", "audit"), allowMissingColumns=True)
    schema = StructType([turns.schema["conversation"], *_REPAIRED.fields])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, edits, at, last, state = None, "", 0, 0, NONE
        for batch in batches:
            out: list[dict] = []

            def insert() -> None:
                nonlocal at, state
                while at < len(edits) and edits[at] == "I":
                    at, state = at + 1, _NEXT[state]
                    out.append({"conversation": key, "edit": "I", "role": ROLES[state], "text": ""})

            for owner, number, who, said, audit in zip(*(batch.column(n) for n in ("conversation", "turn", "role", "text", "audit"))):
                if audit.is_valid:
                    key, edits, at, state = owner.as_py(), audit.as_py(), 0, NONE
                    last = len(edits.rstrip("I"))
                    continue
                insert()
                edit, at = edits[at], at + 1
                if edit != "D":
                    name = who.as_py()
                    state = _KEPT[name[0]][state] if edit == "K" else _NEXT[state]
                    out.append({"conversation": key, "edit": edit, "turn": number.as_py(), "role": name if edit == "K" else ROLES[state], "text": said.as_py()})
                if at == last:  # only closing turns are left
                    insert()
            yield pa.RecordBatch.from_pylist(out, schema=to_arrow)

    to_arrow = _arrow_schema(schema)
    return both.repartition("conversation").sortWithinPartitions("conversation", F.col("audit").isNull(), *_ORDER[1:]).mapInArrow(repair, schema)


def repair_report(df: DataFrame, conversations: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Faults, edits and a checksum of the repaired turns of each of ``conversations``, a table of keys that may hold some without turns.

    The checksum is the SHA-256 of lines ``role:text`` and can't be divided,
    so the turns of one conversation pass through one task, never held
    together.
    """
    plans = plan_repairs(df, conversation, turn, role, text)
    repaired = repair_turns(df, plans, conversation, turn, role, text)
    schema = StructType([repaired.schema["conversation"], StructField("repaired_sha256", StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for owner, who, said in zip(*(batch.column(n) for n in ("conversation", "role", "text"))):
                if state is None or owner.as_py() != key:
                    if state is not None:
                        done.append({"conversation": key, "repaired_sha256": state.hexdigest()})
                    key, state = owner.as_py(), hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{who}:{said}".encode())
            yield pa.RecordBatch.from_pylist(done, schema=to_arrow)
        if state is not None:
            yield pa.RecordBatch.from_pylist([{"conversation": key, "repaired_sha256": state.hexdigest()}], schema=to_arrow)

    to_arrow = _arrow_schema(schema)
    sums = repaired.mapInArrow(digest, schema)
    keys = conversations.select(named(conversation).alias("key")).distinct()
    found = keys.join(plans, F.col("key").eqNullSafe(F.col("conversation")), "left").drop("conversation").join(sums, F.col("key").eqNullSafe(F.col("conversation")), "left")
    none = {"audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    return found.select(F.col("key").alias(conversation), *(F.coalesce(c, none.get(c, F.lit(0).cast("long"))).alias(c) for c in (*_REPAIR.names, "repaired_sha256")))
