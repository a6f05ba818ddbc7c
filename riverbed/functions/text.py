"""Text helpers: byte decoding and the single-space tokenizer of the word counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(col: Column | str) -> Column:
    """Decode UTF-8 bytes, replacing every invalid sequence with U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def space_tokens(col: Column | str) -> Column:
    """Split text at every single space, the way ``String.split(" ")`` does.

    Inner and leading empty tokens are kept, trailing empty tokens are dropped,
    an empty text gives one empty token and a text of only spaces gives none.
    Tabs, carriage returns and newlines are ordinary characters.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.rtrim(c)  # removes trailing spaces only
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def text_lines(col: Column | str) -> Column:
    """Split a text at ``\\n`` into lines.

    A ``\\r`` before ``\\n`` stays in its line, a trailing newline adds no final
    empty line, and an empty text has no line at all.
    """
    c = F.col(col) if isinstance(col, str) else col
    body = F.regexp_replace(c, r"\n\z", "")
    return F.when(c == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
