"""Line and token splitting of free text.

Lines end at LF, CR or CRLF; a terminator at the very end of the text starts no extra
line, and empty or null text has no lines.  Tokens are the pieces of a line between
single U+0020 spaces, following the JVM ``String.split(" ")`` rule: leading and inner
empty tokens are kept, trailing empty tokens are dropped, an empty line yields one empty
token and a non-empty line of only spaces yields none.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"
_FINAL_BREAK = r"(\r\n|\r|\n)\z"


def split_lines(text: Column) -> Column:
    """Array of the lines of ``text`` (terminators removed, content untouched)."""
    body = F.regexp_replace(text, _FINAL_BREAK, "")
    return (F.when(text.isNull() | (text == ""), F.array().cast("array<string>"))
            .otherwise(F.split(body, LINE_BREAK, -1)))


def split_tokens(line: Column) -> Column:
    """Array of the space-separated tokens of one line."""
    body = F.rtrim(line)  # drops trailing U+0020 only, hence the trailing empty tokens
    return (F.when(line == "", F.array(F.lit("")))
            .when(body == "", F.array().cast("array<string>"))
            .otherwise(F.split(body, " ", -1)))


def count_tokens_containing(text: Column, needle: str) -> Column:
    """Number of tokens of ``text`` (all its lines) that contain ``needle``.

    A token is a maximal run of characters other than space, CR and LF, and the empty
    tokens of the splitting rule can never contain a non-empty needle, so counting the
    runs that contain the needle counts exactly the matching tokens: one pass over the
    text, without splitting it into lines or tokens.  A needle holding a space or a line
    break matches no token.
    """
    if not needle:
        raise ValueError("needle must be a non-empty string")
    if any(c in needle for c in " \r\n"):
        return F.lit(0).cast("bigint")
    # From the first needle of a token to its end: one match per token, without backtracking.
    pattern = re.escape(needle) + "[^ \\r\\n]*+"
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("bigint")
