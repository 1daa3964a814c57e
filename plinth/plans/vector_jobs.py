"""Jobs over stored vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plinth.operators.neighbours import nearest_neighbours
from plinth.sources.tables import load_table


def vector_nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` vectors most similar to each stored vector, for looking up similar things."""
    return nearest_neighbours(load_table(spark, data_dir, "embeddings"), k)
