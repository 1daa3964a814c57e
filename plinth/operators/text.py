"""Text documents as lines and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.text import count_tokens_containing, split_lines, split_tokens


def text_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               line_col: str = "line") -> DataFrame:
    """One row per line: ``id_col``, 1-based ``line_no`` and the line text."""
    return docs.select(
        F.col(id_col),
        F.posexplode(split_lines(F.col(text_col))).alias("pos", line_col),
    ).select(id_col, (F.col("pos") + 1).cast("int").alias("line_no"), line_col)


def text_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per token of every line of every document (column ``word``)."""
    lines = docs.select(F.explode(split_lines(F.col(text_col))).alias("line"))
    return lines.select(F.explode(split_tokens(F.col("line"))).alias("word"))


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each distinct token; partial (map-side) counts absorb frequent tokens."""
    return text_tokens(docs, text_col).groupBy("word").agg(F.count("*").alias("count"))


def matching_token_count(docs: DataFrame, needle: str, text_col: str = "text") -> DataFrame:
    """One row: number of tokens containing ``needle``, counted per document in one pass."""
    per_doc = count_tokens_containing(F.col(text_col), needle)
    return docs.agg(F.coalesce(F.sum(per_doc), F.lit(0)).cast("bigint").alias("matches"))


def lines_containing(docs: DataFrame, needle: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Lines that contain ``needle`` at least once, with document id and line number."""
    if not needle:
        raise ValueError("needle must be a non-empty string")
    return text_lines(docs, id_col, text_col).filter(F.col("line").contains(needle))
