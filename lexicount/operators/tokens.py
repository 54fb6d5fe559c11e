"""Tokenizing text into words and (word, 1) pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.functions.text import token_array
from lexicount.operators.lines import normalized_lines


def tokenize(
    df: DataFrame,
    column: str = "line",
    keep: tuple[str, ...] | list[str] = (),
    position_col: str | None = None,
    word_col: str = "word",
) -> DataFrame:
    """One row per token of ``df[column]``.

    Tokens are maximal runs of characters other than space, tab, LF, CR and
    form feed; null and blank texts give no rows.  With ``position_col`` the
    0-based position of the token within its row is added.
    """
    keep = list(keep)
    if position_col:
        return df.select(
            *keep, F.posexplode(token_array(column)).alias(position_col, word_col)
        ).select(*keep, F.col(position_col).cast("long").alias(position_col), word_col)
    return df.select(*keep, F.explode(token_array(column)).alias(word_col))


def words(
    df: DataFrame,
    column: str,
    case_sensitive: bool = True,
    patterns=(),
    keep: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """Token rows of ``df[column]`` in one of the four counting modes.

    Folding (when ``case_sensitive`` is false) comes first, then pattern
    deletion on each line piece, then tokenizing.
    """
    text = normalized_lines(df, column, case_sensitive, patterns, keep)
    return tokenize(text, column, keep=keep)


def word_pairs(tokens: DataFrame, word_col: str = "word") -> DataFrame:
    """(word, 1) for every token occurrence, duplicates kept."""
    return tokens.select(F.col(word_col).alias("word"), F.lit(1).cast("long").alias("cnt"))
