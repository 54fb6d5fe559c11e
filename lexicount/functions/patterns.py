"""Deleting skip-pattern matches from text, one pattern after another.

Each pattern is a Java regular expression whose every leftmost,
non-overlapping match is deleted from the text left by the earlier patterns.
Order matters and patterns are never merged into one alternation: deleting
``b`` and then ``ac`` from ``abc`` leaves nothing, while ``b|ac`` leaves ``ac``.

The list is turned into plan expressions (the patterns travel inside the
plan, the way a job ships small side files to every task):

* A pattern without regex syntax, after resolving escapes such as ``\\.``,
  is a literal.  Deleting a literal is a plain substring replacement, which
  Spark runs on UTF-8 bytes without building Java strings.  Consecutive
  literals form one step, applied with ``aggregate`` over an array so that
  long lists do not nest thousands of expressions.
* When a text holds none of the literals of such a step, nothing is deleted
  and so no new match can appear: the step is skipped for that row.  One regex
  made of all literals tells so, and before it a search for a few short
  strings of which every literal contains one (a common prefix, or rare
  characters such as digits).  This keeps lists of thousands of identifiers
  cheap.
* Consecutive whole-word patterns (``\\bword\\b``) cannot create or destroy
  one another's matches, so they are deleted in one scan by a single
  alternation (see ``WordSetStep``).
* A regex pattern whose matches all contain a known literal (``\\bword\\b``,
  ``https?://...``) only runs on texts containing that literal; consecutive
  such patterns form one ``aggregate`` step.
* Other patterns become ``regexp_replace`` with a constant pattern, compiled
  once per task.
* The empty pattern deletes nothing and is dropped.

Steps are grouped into stages of bounded size; ``apply_stages`` projects one
stage at a time so that the expression tree stays shallow however long the
list is.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.functions.text import as_column, literal_array

# Characters with a meaning in Java regex syntax outside a character class.
_REGEX_SYNTAX = set("\\^$.|?*+()[]{}")

# At most this many steps are nested inside one projection.
STEPS_PER_STAGE = 48

# A common prefix shorter than this is not worth a containment test.
_MIN_GUARD = 2

# At most this many single-character tests guard a run of literals.
_MAX_ANCHORS = 10

# From this many literals on, one search for all of them comes before trying each.
_MANY = 16

# Longer literals are always deleted one by one.
_SHORT = 64


def literal_text(pattern: str) -> str | None:
    """The literal string ``pattern`` matches, or None if it uses regex syntax.

    A backslash before a character that is neither a letter nor a digit
    quotes that character, so ``\\.`` is the literal ``.``.  A backslash
    before a letter or digit is an escape construct (``\\b``, ``\\1``) and
    makes the pattern a regex.
    """
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            if i + 1 >= len(pattern):
                return None
            nxt = pattern[i + 1]
            if nxt.isascii() and nxt.isalnum():
                return None
            out.append(nxt)
            i += 2
            continue
        if ch in _REGEX_SYNTAX:
            return None
        out.append(ch)
        i += 1
    return "".join(out)


def _char_rank(ch: str) -> int:
    """How common a character is in prose, low for rare: digits, then other
    ASCII symbols, then non-ASCII, then upper- and lower-case ASCII letters."""
    if ch.isascii():
        if ch.isdigit():
            return 0
        if ch.isupper():
            return 4
        if ch.islower():
            return 5
        return 1
    return 3


def _any_of(literals: list[str]) -> str:
    """A regex for sorted literals, none of which begins with another one."""
    if len(literals) == 1:
        return _quoted(literals[0])
    prefix = commonprefix([literals[0], literals[-1]])
    branches: dict[str, list[str]] = {}
    for literal in literals:
        branches.setdefault(literal[len(prefix)], []).append(literal[len(prefix):])
    firsts = "".join(_quoted(ch) for ch in branches)
    if all(branch == [ch] for ch, branch in branches.items()):
        return f"{_quoted(prefix)}[{firsts}]"
    return f"{_quoted(prefix)}(?=[{firsts}])(?:{'|'.join(_any_of(branch) for branch in branches.values())})"


def _quoted(text: str) -> str:
    return "".join(ch if ch.isascii() and ch.isalnum() else f"\\x{{{ord(ch):x}}}" for ch in text)


def literal_finder(literals) -> str:
    """A regex that matches any of ``literals`` (the shorter one of two that begin alike), as a tree of their characters.

    One scan tells whether thousands of them need to be tried at all.
    """
    shortest: list[str] = []
    for literal in sorted(set(literals)):
        if not (shortest and literal.startswith(shortest[-1])):
            shortest.append(literal)
    return _any_of(shortest)


def _runs_apart(literals: list[str]) -> list[tuple[list[str], bool]]:
    """``literals`` cut into runs, each with whether it is long and no two matches of it can ever overlap."""
    runs: list[tuple[list[str], bool]] = []
    run: list[str] = []
    starts: set[str] = set()
    ends: set[str] = set()
    parts: set[str] = set()

    def close():
        long = len(run) >= _MANY
        if runs and not long and not runs[-1][1]:
            runs[-1][0].extend(run)
        elif run:
            runs.append((list(run), long))
        for seen in (run, starts, ends, parts):
            seen.clear()

    for literal in literals:
        n = len(literal)
        own_starts, own_ends = {literal[:i] for i in range(1, n)}, {literal[i:] for i in range(1, n)}
        own_parts = {literal[i:j] for i in range(n) for j in range(i + 1, n + 1)} if n <= _SHORT else set()
        if n > _SHORT or own_starts & own_ends or own_ends & starts or own_starts & ends or literal in parts or not own_parts.isdisjoint(run):
            close()
        if n > _SHORT or own_starts & own_ends:
            run.append(literal)
            close()
            continue
        run.append(literal)
        starts |= own_starts
        ends |= own_ends
        parts |= own_parts
    close()
    return runs


@dataclass(frozen=True)
class LiteralStep:
    """Consecutive literal patterns, deleted one after another.

    If no two matches can overlap (``apart``), all are first deleted in one
    scan. When nothing is left to delete then, no deletion has put a new match
    together, and the result is that of deleting them in order.
    """

    literals: tuple[str, ...]
    apart: bool = False

    @property
    def needles(self) -> tuple[str, ...] | None:
        """Strings of which every literal contains at least one, or None.

        If the text contains none of them, no literal of the step can match,
        nothing is deleted and no new match can appear, so the step can be
        skipped for that row.  Either the literals' common prefix, or one
        rare character from each literal when few distinct ones cover all.
        """
        if len(self.literals) < 4:
            return None
        prefix = commonprefix(list(self.literals))
        if len(prefix) >= _MIN_GUARD:
            return (prefix,)
        anchors = {min(lit, key=_char_rank) for lit in self.literals}
        if len(anchors) <= _MAX_ANCHORS and all(_char_rank(a) < 4 for a in anchors):
            return tuple(sorted(anchors))
        return None

    @property
    def finder(self) -> str | None:
        """A regex found where the step changes anything, or None for a few literals, which are as quickly tried."""
        return literal_finder(self.literals) if len(self.literals) >= _MANY else None

    @property
    def guarded(self) -> bool:
        return self.needles is not None or self.finder is not None

    def guard(self, text: Column) -> Column:
        """True when the step may change ``text`` (see ``needles`` and ``finder``)."""
        tests = [reduce(or_, [text.contains(n) for n in self.needles])] if self.needles else []
        return reduce(and_, tests + ([text.rlike(self.finder)] if self.finder else []))

    def apply(self, text: Column) -> Column:
        if len(self.literals) == 1:
            result = F.replace(text, F.lit(self.literals[0]), F.lit(""))
        else:
            result = F.aggregate(
                literal_array(list(self.literals)),
                text,
                lambda acc, lit: F.replace(acc, lit, F.lit("")),
            )
        if self.apart:
            at_once = F.regexp_replace(text, F.lit(self.finder), F.lit(""))
            result = F.when(at_once.rlike(self.finder), result).otherwise(at_once)
        if not self.guarded:
            return result
        return F.when(self.guard(text), result).otherwise(text)


# Zero-width assertions that may open a pattern without consuming text.
_LEADING_ASSERTIONS = ("^", "\\b", "\\B", "\\A", "\\G")
_QUANTIFIERS = set("?*+{")


def required_literal(pattern: str) -> str | None:
    """A non-empty string that every match of ``pattern`` contains, or None.

    The pattern's leading literal run, after any leading zero-width
    assertions, is such a string: ``\\bword\\b`` gives ``word``,
    ``https?://[^ ]*`` gives ``http`` (the quantified ``s`` is dropped) and
    ``<[^>]*>`` gives ``<``.  Patterns with alternation, or that start with a
    group, class or escape sequence, give None.
    """
    if "|" in pattern:
        return None
    core = pattern
    stripped = True
    while stripped:
        stripped = False
        for a in _LEADING_ASSERTIONS:
            if core.startswith(a):
                core, stripped = core[len(a):], True
    run: list[str] = []
    i = 0
    while i < len(core):
        ch = core[i]
        if ch == "\\":
            if i + 1 >= len(core):
                return None
            nxt = core[i + 1]
            if nxt.isascii() and nxt.isalnum():
                break
            run.append(nxt)
            i += 2
            continue
        if ch in _REGEX_SYNTAX:
            break
        run.append(ch)
        i += 1
    if i < len(core) and core[i] in _QUANTIFIERS and run:
        run.pop()
    literal = "".join(run)
    return literal or _required_char(core)


def _skip_quantifier(pattern: str, i: int) -> int:
    """Index after a quantifier (and its lazy/possessive mark) starting at ``i``."""
    if i < len(pattern) and pattern[i] == "{":
        close = pattern.find("}", i)
        i = len(pattern) if close < 0 else close + 1
    elif i < len(pattern) and pattern[i] in "?*+":
        i += 1
    if i < len(pattern) and pattern[i] in "?+":
        i += 1
    return i


def _required_char(pattern: str) -> str | None:
    """A literal character that stands unquantified at the top level of a
    pattern without groups, so every match contains it (``@`` in
    ``[a-z]+@[a-z]+``)."""
    if "(" in pattern or "\\Q" in pattern:
        return None
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "[":
            depth, j = 1, i + 1
            if j < len(pattern) and pattern[j] == "^":
                j += 1
            if j < len(pattern) and pattern[j] == "]":
                return None
            while j < len(pattern) and depth:
                if pattern[j] == "\\":
                    j += 2
                    continue
                if pattern[j] == "[":
                    return None
                if pattern[j] == "]":
                    depth -= 1
                j += 1
            if depth:
                return None
            i = _skip_quantifier(pattern, j)
            continue
        if ch == "\\":
            if i + 1 >= len(pattern):
                return None
            nxt = pattern[i + 1]
            if nxt.isascii() and nxt.isalnum():
                j = i + 2
                if nxt in "pP" and j < len(pattern) and pattern[j] == "{":
                    close = pattern.find("}", j)
                    if close < 0:
                        return None
                    j = close + 1
                elif nxt not in "pPbBAGzZdDsSwWhHvVRX":
                    return None
                i = _skip_quantifier(pattern, j)
                continue
            literal, j = nxt, i + 2
        elif ch in ".^$":
            i = _skip_quantifier(pattern, i + 1)
            continue
        elif ch in _REGEX_SYNTAX:
            return None
        else:
            literal, j = ch, i + 1
        if j < len(pattern) and pattern[j] in _QUANTIFIERS:
            i = _skip_quantifier(pattern, j)
            continue
        return literal
    return None


@dataclass(frozen=True)
class RegexStep:
    """One pattern with regex syntax, deleted with a constant ``regexp_replace``."""

    pattern: str

    def apply(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self.pattern), F.lit(""))


@dataclass(frozen=True)
class NeedleRegexStep:
    """Consecutive regex patterns that each contain a required literal.

    Every pattern only runs on texts holding its literal (``\\bword\\b``
    only where ``word`` occurs), which for lists of word patterns skips most
    of the regex work.  The list is walked with ``aggregate``; a pattern is
    compiled again only when it is actually applied after a different one.
    """

    patterns: tuple[str, ...]

    def apply(self, text: Column) -> Column:
        entries = literal_array(
            [{"p": p, "n": required_literal(p)} for p in self.patterns], "struct<p:string,n:string>"
        )
        return F.aggregate(
            entries,
            text,
            lambda acc, e: F.when(
                acc.contains(e["n"]), F.regexp_replace(acc, e["p"], F.lit(""))
            ).otherwise(acc),
        )


def whole_word(pattern: str) -> str | None:
    """The word of a pattern of the form ``\\bWORD\\b`` whose word is only letters,
    ASCII digits and ``_``, else None."""
    if not (pattern.startswith("\\b") and pattern.endswith("\\b")) or len(pattern) <= 4:
        return None
    word = pattern[2:-2]
    for ch in word:
        if ch.isascii():
            if not (ch.isalnum() or ch == "_"):
                return None
        elif not (ch.isalpha() and ord(ch) < 0x2000):
            return None
    return word


@dataclass(frozen=True)
class WordSetStep:
    """Consecutive ``\\bWORD\\b`` patterns, deleted in one pass.

    A match of ``\\bWORD\\b`` (with WORD made of word characters) is a whole
    run of word characters with non-word characters, or the text's ends, on
    both sides.  Deleting it leaves those non-word neighbours side by side,
    which changes no other run and no other boundary, so such deletions
    neither create nor destroy matches of one another: applying the
    patterns one after another deletes exactly the runs equal to any of the
    words, which one alternation ``\\b(?:w1|w2|...)\\b`` deletes in a single
    scan.
    """

    words: tuple[str, ...]

    @property
    def alternation(self) -> str:
        return "\\b(?:" + "|".join(dict.fromkeys(self.words)) + ")\\b"

    def apply(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self.alternation), F.lit(""))


Step = LiteralStep | RegexStep | NeedleRegexStep | WordSetStep


def plan_steps(patterns: list[str] | tuple[str, ...]) -> list[Step]:
    """Turn an ordered pattern list into deletion steps (see module doc)."""
    steps: list[Step] = []
    literals: list[str] = []
    needled: list[str] = []
    words: list[str] = []

    def flush_literals():
        if literals:
            steps.extend(LiteralStep(tuple(run), apart) for run, apart in _runs_apart(literals))
            literals.clear()

    def flush_needled():
        if needled:
            steps.append(NeedleRegexStep(tuple(needled)))
            needled.clear()

    def flush_words():
        if words:
            flush_needled()
            steps.append(WordSetStep(tuple(words)))
        words.clear()

    for pattern in patterns:
        if pattern == "":
            continue
        literal = literal_text(pattern)
        if literal is not None:
            flush_words()
            flush_needled()
            if literal:
                literals.append(literal)
            continue
        flush_literals()
        word = whole_word(pattern)
        if word is not None:
            words.append(word)
            continue
        flush_words()
        if required_literal(pattern) is not None:
            needled.append(pattern)
            continue
        flush_needled()
        steps.append(RegexStep(pattern))
    flush_words()
    flush_literals()
    flush_needled()
    return steps


def _reads_input_once(step: Step) -> bool:
    """Whether the step refers to its input once, inside generated code."""
    if isinstance(step, (RegexStep, WordSetStep)):
        return True
    if isinstance(step, LiteralStep):
        return len(step.literals) == 1 and not step.guarded
    return False


def plan_stages(patterns) -> list[list[Step]]:
    """Group steps into stages, each projected on its own.

    A step that reads its input more than once (a guarded literal run reads
    it in the test, the deletion and the fallback) or evaluates it outside
    generated code (``aggregate``) starts a new stage, so its input is a
    plain column and never a nested chain that would be evaluated again for
    every reference.  Stages also hold at most ``STEPS_PER_STAGE`` steps.
    """
    stages: list[list[Step]] = []
    for step in plan_steps(patterns):
        if not stages or len(stages[-1]) >= STEPS_PER_STAGE or not _reads_input_once(step):
            stages.append([])
        stages[-1].append(step)
    return stages


def apply_steps(text: Column | str, steps) -> Column:
    col = as_column(text)
    for step in steps:
        col = step.apply(col)
    return col


def apply_stages(df: DataFrame, column: str, patterns) -> DataFrame:
    """Delete ``patterns`` in order from ``df[column]``, one stage per projection.

    Each stage reads the previous stage's column twice: its result is guarded
    by ``octet_length(previous) >= 0``, which is true for every non-null text
    and null (giving null, as the deletion itself would) otherwise.  The
    optimizer only merges projections whose costly inputs are read once, so
    the stages stay separate projections in one pipelined code-generated
    stage instead of collapsing into one expression thousands of levels deep,
    which would overflow the stack while planning.
    """
    stages = plan_stages(patterns)
    if not stages:
        return df
    names = df.columns
    for stage in stages:
        prev = F.col(column)
        stripped = apply_steps(prev, stage)
        if len(stages) > 1:
            stripped = F.when(F.octet_length(prev) >= 0, stripped)
        df = df.select(*[stripped.alias(c) if c == column else F.col(c) for c in names])
    return df


#: One deletion step as data: run ``regex``, or delete ``literals`` in order, where the text holds one of ``needles`` and a match of ``finder`` (each only if given). ``apart``: see ``LiteralStep``.
STEP_TYPE = "struct<needles:array<string>,finder:string,apart:boolean,literals:array<string>,regex:string>"

#: A line piece and how often it stands in the text.
PIECE_TYPE = "struct<piece:string,copies:bigint>"


def step_rows(patterns) -> list[dict]:
    """The deletion steps of an ordered pattern list as values of ``STEP_TYPE``."""
    rows = []
    for step in plan_steps(patterns):
        if isinstance(step, LiteralStep):
            rows.append({"needles": list(step.needles or ()), "finder": step.finder, "apart": step.apart, "literals": list(step.literals), "regex": None})
        elif isinstance(step, NeedleRegexStep):
            rows += [{"needles": [required_literal(p)], "finder": None, "apart": False, "literals": [], "regex": p} for p in step.patterns]
        else:
            regex = step.alternation if isinstance(step, WordSetStep) else step.pattern
            rows.append({"needles": [], "finder": None, "apart": False, "literals": [], "regex": regex})
    return rows


def delete_by_steps(pieces: Column | str, steps: Column | str) -> Column:
    """``pieces`` (an array of ``PIECE_TYPE``) after the row's own ``steps`` (an array of ``STEP_TYPE``), applied in order.

    The lists are data and not part of the plan, so one plan serves any
    number of them. Every step runs over all pieces before the next one
    starts: a regular expression is compiled when it differs from the one
    used last, so once for an array and not once for a piece.
    """

    def apply(text: Column, step: Column) -> Column:
        may_match = (F.size(step["needles"]) == 0) | F.exists(step["needles"], lambda n: text.contains(n))
        may_match = may_match & (step["finder"].isNull() | (F.regexp_instr(text, step["finder"]) > 0))
        without_literals = F.aggregate(step["literals"], text, lambda acc, lit: F.replace(acc, lit, F.lit("")))
        at_once = F.regexp_replace(text, step["finder"], F.lit(""))
        without_literals = F.when(step["apart"] & (F.regexp_instr(at_once, step["finder"]) == 0), at_once).otherwise(without_literals)
        deleted = F.when(step["regex"].isNull(), without_literals).otherwise(F.regexp_replace(text, step["regex"], F.lit("")))
        return F.when(may_match, deleted).otherwise(text)

    def apply_to_all(left: Column, step: Column) -> Column:
        return F.transform(left, lambda p: F.struct(apply(p["piece"], step).alias("piece"), p["copies"].alias("copies")))

    return F.aggregate(as_column(steps), as_column(pieces), apply_to_all)
