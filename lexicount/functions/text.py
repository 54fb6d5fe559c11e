"""Column expressions for the text side of word counting.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation on the executors.

The rules these expressions implement:

* Lines break at CRLF, CR or LF; CRLF is one boundary.
* Folding is Spark's ``lower``: locale-free Unicode full case mapping, with
  final sigma and dotted capital I handled by ICU.
* A token is a maximal run of characters other than the five delimiters
  space, tab, LF, CR and form feed.  Punctuation, vertical tab, no-break space
  and byte-order marks are token characters.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# The line terminators of the text reader, longest first so CRLF is one break.
LINE_BREAK_REGEX = r"\r\n|\r|\n"

# The five token delimiters: space, tab, LF, CR and form feed.
TOKEN_DELIMITERS = " \t\n\r\f"
TOKEN_SPLIT_REGEX = "[ \t\n\r\f]+"


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def line_pieces(text: Column | str) -> Column:
    """Array of the pieces of ``text`` between line breaks.

    Empty pieces are kept, including one at either end when the text starts
    or ends with a break.  A null text gives a null array (and so no rows once
    exploded).
    """
    return F.split(as_column(text), LINE_BREAK_REGEX, -1)


def fold_case(text: Column | str) -> Column:
    """Lowercase by the locale-free Unicode full case mapping."""
    return F.lower(as_column(text))


def maybe_fold(text: Column | str, case_sensitive: bool) -> Column:
    return as_column(text) if case_sensitive else fold_case(text)


def token_array(text: Column | str) -> Column:
    """Array of the tokens of ``text``; line breaks are delimiters too.

    Splitting on delimiter runs leaves an empty string at either end when the
    text starts or ends with a delimiter; those are removed.
    """
    return F.array_remove(F.split(as_column(text), TOKEN_SPLIT_REGEX, -1), "")


def token_count(text: Column | str) -> Column:
    """Number of tokens in ``text`` (0 for null)."""
    return F.coalesce(F.size(token_array(text)), F.lit(0)).cast("long")


def line_piece_count(text: Column | str) -> Column:
    """Number of line pieces in ``text``: an empty text is one piece, null none."""
    return F.coalesce(F.size(line_pieces(text)), F.lit(0)).cast("long")


def drop_final_terminator(pieces: Column) -> Column:
    """Drop the empty last piece that a final line terminator leaves behind.

    This is how line readers treat a file: ``"a\\n"`` is one line and an empty
    file has none.
    """
    return F.when(
        F.element_at(pieces, -1) == F.lit(""),
        F.slice(pieces, 1, F.size(pieces) - 1),
    ).otherwise(pieces)


def literal_array(values: list, element_type: str = "string") -> Column:
    """A constant array column holding ``values``.

    Built from one JSON literal that the optimizer folds into a constant, so
    a list of thousands of values costs one expression instead of thousands.
    ``element_type`` is a DDL type such as ``string`` or
    ``struct<p:bigint,s:string>`` (struct values are given as dicts).
    """
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
