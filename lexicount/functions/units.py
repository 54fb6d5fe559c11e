"""Cutting text into units from which patterns can be deleted one by one.

Most skip patterns match within a single word. Deleting them from every
distinct word once gives the same words as deleting them from the whole text,
and a large text has far fewer distinct words than lines. Patterns that may
match across a space need care:

* ``the `` (a word's end and the space after it) joins a word to the next one,
  so words that hold those letters in that order stay with the next word.
* Others (``<[^>]*>``) keep a whole line piece together if it holds the
  characters that every match has, in their order.

Deleting never adds or reorders characters, so neither test can miss a match
that only arises when earlier patterns are gone.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexicount.functions.patterns import literal_text, required_literal
from lexicount.functions.text import as_column, fold_case, token_array

# Word delimiters that a line piece can hold, and how a negated class names them.
_DELIMITERS = {" ": r"\ |\\s", "\t": r"\t|\\t|\\s", "\f": r"\f|\\f|\\s"}
_IN_CLASS = r"(?:[^\[\]\\&^\x00-\x20]|\\[^\w\s])"
_IN_NEGATED = r"(?:[^\[\]\\&]|\\[tfnrs]|\\[^\w\s])"


def _never_takes(delimiter: str) -> re.Pattern:
    """Recognizes patterns of plain syntax whose matches neither hold ``delimiter`` nor depend on what lies beyond it."""
    atoms = [
        rf"[^\\\[\](){{}}.^$|?*+{delimiter}]",
        r"\\[bdw]|\\p\{[LMN]\}|\\[^\w\s]",
        rf"\[{_IN_CLASS}(?:{_IN_CLASS}|\^)*\]",
        rf"\[\^{_IN_NEGATED}*(?:{_DELIMITERS[delimiter]}){_IN_NEGATED}*\]",
        r"\((?!\?)|\(\?:|\)|\|",
        r"[?*+][?+]?|\{\d+(?:,\d*)?\}[?+]?",
    ]
    return re.compile(f"(?:{'|'.join(atoms)})*")


_WITHIN = {d: _never_takes(d) for d in _DELIMITERS}


def crossed_delimiters(pattern: str) -> str:
    """The word delimiters that a match of ``pattern`` may hold or look across."""
    return "".join(d for d, within in _WITHIN.items() if not within.fullmatch(pattern))


def _needed(pattern: str) -> str | None:
    """Characters that every match holds in this order, or None if there are none to tell."""
    return literal_text(pattern) or required_literal(pattern)


def can_cut(pattern: str) -> bool:
    """Whether texts can be told in which ``pattern`` never matches across words."""
    return not crossed_delimiters(pattern) or _needed(pattern) is not None


def _one_of(chars: str) -> str:
    return "".join(f"\\x{{{ord(c):x}}}" for c in chars)


def _in_order(chars: str, without: str = "") -> str:
    return "".join(f"[^{_one_of(c + without)}]*+{_one_of(c)}" for c in chars)


def text_units(piece: Column | str, patterns, any_case: bool = False) -> Column:
    """Array of the units of a line piece; ``patterns`` (each must pass ``can_cut``) can be deleted from every unit alone.

    Blank stretches between units are left out. ``patterns`` may also be all
    those of several lists, none of which has one of them twice. With
    ``any_case`` the units serve the lowercased text as well.
    """
    piece = as_column(piece)
    joining, whole, blind = None, {}, "(?iu)" if any_case else ""
    for pattern in patterns:
        crossed = crossed_delimiters(pattern)
        if not crossed:
            continue
        literal = literal_text(pattern)
        plain = not any_case or _needed(pattern).isascii()  # others may come from characters that no case-blind test finds
        if joining is None and plain and literal and literal[:-1] and literal[-1] in _DELIMITERS and not set(literal[:-1]) & set(_DELIMITERS):
            joining = literal
            continue
        held = f"\\A(?=[^{_one_of(crossed)}]*+[{_one_of(crossed)}]){_in_order(_needed(pattern))}"
        whole[held] = piece.rlike(blind + held) if plain else piece.rlike(held) | fold_case(piece).rlike(held)
    units = token_array(piece)
    if joining:
        rest = f"[^{_one_of(''.join(_DELIMITERS))}]"
        joined = f"{_in_order(joining[:-1], ''.join(_DELIMITERS))}{rest}*+{_one_of(joining[-1])}"
        units = F.regexp_extract_all(piece, F.lit(f"{blind}(?:{joined})++{rest}*+|{rest}++"), F.lit(0))
    if whole:
        units = F.when(reduce(or_, list(whole.values())), F.array(piece)).otherwise(units)
    return units
