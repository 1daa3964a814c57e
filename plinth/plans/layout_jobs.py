"""Caching, persistence levels, repartitioning and table sizes."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.sources.tables import DOMAIN_TABLES, load_table
from plinth.workspace import fingerprint, job_folder


def squares(spark: SparkSession, n: int) -> DataFrame:
    """Integers ``0..n-1`` and their squares as 64-bit integers; a square that does not fit is null."""
    return spark.range(n).select("id", F.try_multiply("id", "id").alias("square"))


def cached_squares_counts(spark: SparkSession, data_dir: str,
                          view: str | None = None) -> DataFrame:
    """Count a squares table sized like ``lineitem`` from cache, disk-only storage and SQL.

    The table is cached and counted twice (filling, then reading the cache), released and
    persisted disk-only, then cached by name for a SQL count, and released at the end.
    """
    view = view or f"cached_squares_{fingerprint(data_dir)}"
    n = load_table(spark, data_dir, "lineitem").count()
    table = squares(spark, n)
    table.cache()
    try:
        first_count = table.count()
        cached_count = table.count()
    finally:
        table.unpersist(blocking=True)
    table.persist(StorageLevel.DISK_ONLY)
    try:
        disk_count = table.count()
    finally:
        table.unpersist(blocking=True)
    table.createOrReplaceTempView(view)
    spark.sql(f"CACHE TABLE `{view}`")
    try:
        sql_count = spark.sql(f"SELECT count(*) FROM `{view}`").first()[0]
    finally:
        spark.sql(f"UNCACHE TABLE IF EXISTS `{view}`")
    return spark.range(1).select(
        F.lit(first_count).cast("bigint").alias("first_count"),
        F.lit(cached_count).cast("bigint").alias("cached_count"),
        F.lit(disk_count).cast("bigint").alias("disk_count"),
        F.lit(sql_count).cast("bigint").alias("sql_count"))


def partition_sizes(df: DataFrame, partitions: int, output: str) -> DataFrame:
    """Rows per partition after a round-robin repartition into ``partitions`` partitions.

    The whole rows are written to ``output`` with the partition each went to, and counted there.

    Round-robin placement spreads rows evenly whatever their values, so no key can make a
    partition hot.  Partitions left empty (fewer rows than partitions) are reported with 0.
    """
    (df.repartition(partitions).withColumn("partition_id", F.spark_partition_id())
     .write.mode("overwrite").parquet(output))
    counts = df.sparkSession.read.schema("partition_id int").parquet(output).groupBy("partition_id").agg(F.count("*").alias("rows"))
    ids = df.sparkSession.range(partitions).select(F.col("id").cast("int").alias("partition_id"))
    return (ids.join(counts, "partition_id", "left")
            .select("partition_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def range_repartition(spark: SparkSession, data_dir: str, partitions: int = 16) -> DataFrame:
    """Spread every ``lineitem`` row evenly over ``partitions`` partitions; rows per partition."""
    output = job_folder(spark, "range_repartition", data_dir, partitions) + "/rows"
    return partition_sizes(load_table(spark, data_dir, "lineitem"), partitions, output)


def table_row_counts(spark: SparkSession, data_dir: str,
                     tables: tuple[str, ...] = DOMAIN_TABLES) -> DataFrame:
    """Row count of each domain table (answered from Parquet footers where possible)."""
    counts = [load_table(spark, data_dir, t).agg(F.count("*").alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    return reduce(DataFrame.unionByName, counts)


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their names).

SQUARES_COUNTS_SQL = """SELECT count(*) AS first_count, count(*) AS cached_count,
       count(*) AS disk_count, count(*) AS sql_count
FROM lineitem"""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in DOMAIN_TABLES)
