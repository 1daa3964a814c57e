"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from plinth.workspace import shared_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and return a read of what was written.

    This cuts the lineage: later passes read the files instead of repeating the work, and
    they survive the loss of any executor.  Every call uses a folder of its own.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/plinth/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
