"""Line-level operators: split text into line pieces, fold case, delete patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.functions.patterns import apply_stages
from lexicount.functions.text import as_column, fold_case as fold_column, line_pieces


def split_lines(
    df: DataFrame,
    column: str = "line",
    keep: tuple[str, ...] | list[str] = (),
    piece_col: str | None = "piece",
) -> DataFrame:
    """One row per line piece of ``df[column]``, split at CRLF, CR or LF.

    Empty pieces are kept (an empty text is one empty piece; a break at either
    end gives an empty piece there); a null text gives no row.  ``keep``
    columns are carried along, and ``piece_col`` (when given) holds the
    0-based index of the piece within its row.
    """
    keep = list(keep)
    if piece_col:
        return df.select(
            *keep, F.posexplode(line_pieces(column)).alias(piece_col, column)
        ).select(*keep, F.col(piece_col).cast("long").alias(piece_col), column)
    return df.select(*keep, F.explode(line_pieces(column)).alias(column))


def fold_case(df: DataFrame, column: str = "line") -> DataFrame:
    """Lowercase ``df[column]`` in place; nulls stay null, other columns unchanged."""
    return df.select(
        *[fold_column(c).alias(c) if c == column else F.col(c) for c in df.columns]
    )


def strip_patterns(df: DataFrame, column: str, patterns) -> DataFrame:
    """Delete every match of each pattern, in order, from ``df[column]``.

    ``df[column]`` should already be split into line pieces (see
    ``split_lines``) so that anchors, ``\\s`` and friends see one line at a
    time.  Deletion edits text and never drops a row.
    """
    return apply_stages(df, column, list(patterns))


def normalized_lines(
    df: DataFrame,
    column: str,
    case_sensitive: bool = True,
    patterns=(),
    keep: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """The text that tokenizing sees, in the job's order: fold, then delete.

    Without patterns the text is not split into pieces at all: line breaks
    are token delimiters, so tokens never cross them, and folding never
    looks across a line break (breaks are neither cased nor case-ignorable),
    so the whole text can be tokenized as it is.  With patterns every piece
    is a row, because a pattern must see one line at a time.
    """
    keep = list(keep)
    text: Column = as_column(column)
    if not case_sensitive:
        text = fold_column(text)
    if not patterns:
        return df.select(*keep, text.alias(column))
    pieces = df.select(*keep, F.explode(line_pieces(text)).alias(column))
    return strip_patterns(pieces, column, patterns)
