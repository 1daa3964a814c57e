"""Keyed upserts into Parquet tables without a transactional table format.

``merge_into_table`` replaces, for every key present in the update, the target's row with
the update's row, and keeps the target's other rows.  The target is an external table
partitioned by a coarse column (for example ``year``) over a stable folder.  Only the
partitions that received updates are rewritten (dynamic partition overwrite of the folder),
so the cost grows with the update and not with the table.  The merged partitions are
checkpointed before they replace the old files, which cuts the plan's dependency on the
files being replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plinth.workspace import external_table


def merge_into_table(spark: SparkSession, updates: DataFrame, table: str, keys: list[str],
                     partition_col: str, location: str) -> DataFrame:
    """Upsert ``updates`` into ``table`` (files at ``location``) on ``keys``.

    The table is created over ``location`` when missing and re-attached, with its
    partitions, by any later application.
    """
    if partition_col not in keys:
        raise ValueError("the partition column must be one of the keys")
    columns = updates.columns
    data_cols = [f for f in updates.schema.fields if f.name != partition_col]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                    for f in data_cols + [updates.schema[partition_col]])
    external_table(spark, table, ddl, location, partition_col)
    target = spark.table(table).select(*columns)
    touched = updates.select(partition_col).distinct()
    current = target.join(touched, partition_col, "left_semi")
    kept = current.join(updates.select(*keys), keys, "left_anti")
    merged = kept.unionByName(updates).checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(location))
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
    return spark.table(table)
