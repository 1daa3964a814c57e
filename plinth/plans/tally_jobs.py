"""Colour tallies per state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.sources.tables import load_table

# The six standard candy colours, one pivot column each.
STANDARD_COLORS = ("Red", "Blue", "Yellow", "Green", "Orange", "Brown")


TALLY_SCHEMA = T.StructType([T.StructField("state", T.StringType()), T.StructField("color", T.StringType()),
                             T.StructField("count", T.IntegerType())])


def color_counts(tallies: DataFrame) -> DataFrame:
    """Rows with a non-null ``count`` per (state, color), largest first.

    ``total`` counts rows, not the sum of ``count``; texts group exactly as stored.
    """
    return (tallies.groupBy("state", "color")
            .agg(F.count("count").alias("total"))
            .orderBy(F.desc("total")))


def color_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tally rows with a count, per state and colour."""
    return color_counts(load_table(spark, data_dir, "color_tallies", TALLY_SCHEMA))


def color_counts_for_state(spark: SparkSession, data_dir: str, state: str = "CA") -> DataFrame:
    """Tally rows with a count per colour for one state (the filter reaches the scan)."""
    tallies = load_table(spark, data_dir, "color_tallies").filter(F.col("state") == state)
    return color_counts(tallies)


def color_state_pivot(spark: SparkSession, data_dir: str,
                      colors: tuple[str, ...] = STANDARD_COLORS) -> DataFrame:
    """One row per state with a column per colour counting its rows that have a count.

    Written as conditional counts in a single aggregation: each state's row exists even
    when none of its colours is standard, and absent colours count 0.
    """
    tallies = load_table(spark, data_dir, "color_tallies")
    return tallies.groupBy("state").agg(*[
        F.count(F.when(F.col("color") == c, F.col("count"))).alias(c) for c in colors
    ])


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their names).

COLOR_COUNTS_BY_STATE_SQL = """SELECT state, color, count("count") AS total
FROM color_tallies GROUP BY state, color"""

COLOR_COUNTS_FOR_STATE_SQL = """SELECT state, color, count("count") AS total
FROM color_tallies WHERE state = 'CA' GROUP BY state, color"""

COLOR_STATE_PIVOT_SQL = """SELECT state,
       count("count") FILTER (WHERE color = 'Red') AS Red,
       count("count") FILTER (WHERE color = 'Blue') AS Blue,
       count("count") FILTER (WHERE color = 'Yellow') AS Yellow,
       count("count") FILTER (WHERE color = 'Green') AS Green,
       count("count") FILTER (WHERE color = 'Orange') AS Orange,
       count("count") FILTER (WHERE color = 'Brown') AS Brown
FROM color_tallies GROUP BY state"""
