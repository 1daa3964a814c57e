"""Numeric parsing and arithmetic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign followed by ASCII digits only (Java regex classes are ASCII by default).
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def strict_int(text: Column | str, bits: int = 32) -> Column:
    """Parse integer text strictly.

    The text, with surrounding space characters removed, must be an optional ``+``/``-``
    followed by ASCII digits whose value fits the integer width; anything else (null,
    empty, decimals, thousands separators, letters, other digit scripts) gives null.
    ``try_cast`` keeps this null-safe under ANSI mode, where a plain cast would raise.
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(col)
    target = "int" if bits == 32 else "bigint"
    return F.when(trimmed.rlike(_SIGNED_DIGITS), trimmed.try_cast(target))


def round_half_away_ratio(total: Column, count: Column, digits: int = 2,
                          precision: int = 4) -> Column:
    """``total / count`` rounded half away from zero to ``digits`` decimals, as a decimal.

    Rounds once, from the doubled sum over the doubled count, which is exact while those stay
    below 2**53.  Null when ``count`` is 0 or null, or when the
    rounded magnitude does not fit ``decimal(precision, digits)``.
    """
    scale = 10 ** digits
    units = (F.abs(total) * (2 * scale) + count) / (2 * count)
    rounded = F.signum(total).cast("bigint") * F.floor(units).cast("bigint")
    limit = 10 ** precision
    decimal_type = f"decimal({precision},{digits})"
    return F.when((count > 0) & (F.abs(rounded) < limit),
                  (rounded.cast(f"decimal({precision + 2},0)") / F.lit(scale)).cast(decimal_type))
