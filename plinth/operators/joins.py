"""Join strategies with explicit skew handling.

* ``salted_join`` finds the heavy keys of the large side, salts their rows in proportion to
  their number and repeats the matching rows of the other side once per salt, then runs one
  shuffle join on (key, salt).  A key holding a third of all rows is spread over many tasks
  instead of landing in one.
* ``bucketed_join`` saves both sides as tables bucketed alike on the key, so the join reads
  co-partitioned files and needs no exchange.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_SALT = 1_000_000
ROWS_PER_BUCKET = 4_000_000
ROWS_PER_WRITER = 1_000_000


def hot_keys(df: DataFrame, key: str, min_rows: int = ROWS_PER_SALT) -> DataFrame:
    """(key, rows) of every key with more than ``min_rows`` rows.

    There can be no more such keys than ``min_rows`` goes into the row count, a millionth of the
    table by default.
    """
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("rows"))
            .filter(F.col("rows") > min_rows))


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                how: str = "inner", rows_per_salt: int = ROWS_PER_SALT,
                hint: str | None = "merge", most_rows: str | None = None) -> DataFrame:
    """Equi-join ``big`` to ``small`` with heavy keys of ``big`` cut into even pieces.

    ``how`` is ``inner``, ``left`` or ``left_anti``; rows of ``big`` are never dropped or
    duplicated beyond what the join itself asks for.  Every key with ``n`` rows, more than
    ``rows_per_salt``, gets ``ceil(n / rows_per_salt)`` salts: each of its rows in ``big`` takes a
    salt from a hash of the whole row, and its rows in ``small`` are repeated once per salt; every
    other row gets salt 0.  The join then runs on (key, salt) as one shuffle join in which no
    piece of a heavy key holds much more than ``rows_per_salt`` rows.  ``hint`` picks the strategy
    for the salted join (``merge``: shuffle both sides and merge sorted runs).  ``most_rows`` names a
    column of ``small`` that is known to hold at least the number of the key's rows in ``big``, which
    then need not be counted; ``small`` must have one row per key.
    """
    heavy = hot_keys(big, big_key, rows_per_salt) if most_rows is None else small.filter(
        F.col(most_rows) > rows_per_salt).select(F.col(small_key).alias(big_key), F.col(most_rows).alias("rows"))
    # Broadcast: at most one heavy key per ``rows_per_salt`` rows of ``big``.
    hot = F.broadcast(heavy.select(
        F.col(big_key).alias("_hot_key"),
        F.ceil(F.col("rows") / F.lit(rows_per_salt)).cast("int").alias("_salts")))
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in big.columns])
    big_salted = (big.join(hot, big[big_key] == hot["_hot_key"], "left")
                  .withColumn("_salt", F.coalesce(F.pmod(row_hash, F.col("_salts")), F.lit(0))
                              .cast("int"))
                  .drop("_hot_key", "_salts"))
    small_salted = (small.join(hot, small[small_key] == hot["_hot_key"], "left")
                    .withColumn("_small_salt", F.explode(
                        F.when(F.col("_salts") > 1, F.sequence(F.lit(0), F.col("_salts") - 1))
                        .otherwise(F.array(F.lit(0)))))
                    .drop("_hot_key", "_salts"))
    if hint:
        small_salted = small_salted.hint(hint)
    condition = ((big_salted[big_key] == small_salted[small_key])
                 & (big_salted["_salt"] == small_salted["_small_salt"]))
    return big_salted.join(small_salted, condition, how).drop("_salt", "_small_salt")


def sort_merge_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                    how: str = "inner") -> DataFrame:
    """Shuffle both sides on the key and merge sorted runs; neither side is broadcast."""
    return left.join(right.hint("merge"), left[left_key] == right[right_key], how)


def bucket_count(rows: int, least: int) -> int:
    """Buckets for a table of ``rows`` rows: ``least`` times a power of two, ``ROWS_PER_BUCKET`` or fewer each."""
    return least * 2 ** max(0, math.ceil(math.log2(max(1, rows) / (least * ROWS_PER_BUCKET))))


def save_bucketed(df: DataFrame, table: str, key: str, buckets: int,
                  rows_per_writer: int = ROWS_PER_WRITER) -> None:
    """Replace ``table`` with ``df`` hashed into ``buckets`` buckets on ``key``.

    One task writes each bucket, or several where buckets are large: about one for every
    ``rows_per_writer`` rows, whatever their keys.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    writers = max(1, math.ceil(df.count() / (buckets * rows_per_writer)))
    share = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in df.columns)), F.lit(writers))
    (df.repartition(buckets * writers, F.pmod(F.hash(key), F.lit(buckets)), share)
     .write.format("parquet").bucketBy(buckets, key).sortBy(key).saveAsTable(table))


def bucketed_join(spark: SparkSession, left_table: str, right_table: str, left_key: str,
                  right_key: str, rows_per_key: int = ROWS_PER_SALT) -> DataFrame:
    """Inner join of two tables bucketed alike on their keys; neither side is shuffled.

    A bucket is read by one task, so keys of ``left`` with more than ``rows_per_key`` rows are
    joined apart: their rows are read in ordinary file splits, and their few partners in
    ``right``, which should hold about one row per key, are broadcast.
    """
    left, right = spark.table(left_table), spark.table(right_table)
    # Counting per key follows the buckets too; at most one key per ``rows_per_key`` rows is hot.
    hot = F.broadcast(hot_keys(left, left_key, rows_per_key).select(F.col(left_key).alias("_hot")))
    usual = left.join(hot, left[left_key] == hot["_hot"], "left_anti")
    # Read as plain files, since the buckets would put a key back into one task.
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {left_table}")
    location = described.filter("col_name = 'Location'").first()["data_type"]
    files = spark.read.schema(left.schema).parquet(location)
    heavy = files.join(hot, files[left_key] == hot["_hot"], "left_semi")
    partners = F.broadcast(right.join(hot, right[right_key] == hot["_hot"], "left_semi"))
    return (usual.join(right.hint("merge"), F.col(left_key) == F.col(right_key))
            .unionAll(heavy.join(partners, F.col(left_key) == F.col(right_key))))
