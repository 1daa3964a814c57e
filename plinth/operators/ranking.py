"""Top-k selections with an explicit rank column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_ranked(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with ranks 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition (``TakeOrderedAndProject``), so there is no full sort.  The
    rank is numbered over those ``k`` rows only.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col),
                      *df.columns)
