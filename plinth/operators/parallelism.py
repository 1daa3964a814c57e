"""Making sure CPU-heavy row work runs on every core."""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_MIN_BYTES = 1 << 20


def spread_input(df: DataFrame, min_partitions: int | None = None,
                 min_bytes: int = DEFAULT_MIN_BYTES) -> DataFrame:
    """Round-robin ``df`` over ``min_partitions`` tasks when its scan yields fewer.

    A file with one large row group is read by one task, and everything up to the first
    shuffle (tokenizing, JSON parsing, text-to-number parsing) then runs on a single core.
    When the input has fewer partitions than the cluster has cores (``defaultParallelism``
    unless given) and is at least ``min_bytes`` large, the rows are spread evenly first.
    Large inputs already arrive in many more partitions than cores, so for them this adds
    nothing.  Filters and column selections still reach the scan below the repartition.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        partitions = df._jdf.rdd().getNumPartitions()
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except AttributeError:  # no JVM handle (e.g. a remote session): leave the plan alone
        return df
    if partitions >= target or size < min_bytes:
        return df
    return df.repartition(target)
