"""Parsing a column of JSON text into typed columns with a schema inferred from the data."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def inferred_json_schema(df: DataFrame, column: str) -> str | None:
    """DDL type covering every JSON value of ``column`` (null when none parses).

    The inference is one distributed aggregation (``schema_of_variant_agg`` merges the type
    of every parsed value), so every row is considered and nothing but the schema text
    reaches the driver.  Object types become structs and JSON-null-only fields strings.
    """
    merged = df.agg(F.schema_of_variant_agg(F.try_parse_json(F.col(column)))).first()[0]
    if merged is None:
        return None
    return re.sub(r"\bVOID\b", "STRING", merged.replace("OBJECT<", "STRUCT<"))


def parse_json_column(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Replace (or add as ``alias``) ``column`` parsed with its inferred schema.

    Parsing is permissive: a value that is not valid JSON gives a struct whose fields are
    all null, and a field that does not fit the merged type is null.
    """
    schema = inferred_json_schema(df, column)
    parsed = F.lit(None) if schema is None else F.from_json(F.col(column), schema)
    return df.withColumn(alias or column, parsed)
