"""Micro-batch sinks that make replays harmless.

Structured Streaming re-runs a micro-batch with the same ``batch_id`` and the same input
after a failure or restart (the offsets are logged before the batch runs).  Each sink here
writes a batch's rows to a place named by its ``batch_id`` and *replaces* that place, so a
replay rewrites the same rows instead of adding them again: exactly-once output on top of
at-least-once execution.

* ``BatchLog``: a folder of ``batch_id=<n>`` Parquet sub-folders.  Aggregating jobs log what each
  batch adds and group it when read, which is exact for late data.
* ``CatalogTableSink``: a catalog table partitioned by ``batch_id``; each batch replaces
  its own partition folder and registers the partition, so readers see it at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from plinth.workspace import external_table, is_directory

BatchHandler = Callable[[DataFrame, int], None]


class BatchLog:
    """What each batch wrote, as Parquet folders ``batch_id=<n>`` under ``path``."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("overwrite") \
            .parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        if not is_directory(spark, self.path):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self.path).select(*self.schema.fieldNames())


class CatalogTableSink:
    """A catalog table partitioned by ``batch_id``; replays replace their partition.

    The table's files live at ``location``, a stable folder, so that a restarted
    application re-attaches the rows already written before resuming the stream.
    """

    def __init__(self, table: str, schema: T.StructType, location: str):
        self.table = table
        self.schema = schema
        self.location = location

    def ensure(self, spark: SparkSession) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        external_table(spark, self.table, f"{columns}, batch_id BIGINT", self.location,
                       "batch_id")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the batch's partition folder, then make sure the catalog lists it."""
        rows.select(*self.schema.fieldNames()).write.mode("overwrite") \
            .parquet(f"{self.location.rstrip('/')}/batch_id={batch_id}")
        rows.sparkSession.sql(
            f"ALTER TABLE {self.table} ADD IF NOT EXISTS PARTITION (batch_id={batch_id})")

    def read(self, spark: SparkSession) -> DataFrame:
        spark.catalog.refreshTable(self.table)
        return spark.table(self.table).select(*self.schema.fieldNames())


# A bounded run: process everything available, in micro-batches sized by the source's
# per-trigger limits (maxFilesPerTrigger, maxOffsetsPerTrigger), then stop.  Continuous
# deployments pass a fixed interval such as {"processingTime": "5 seconds"}.
DEFAULT_TRIGGER = {"availableNow": True}


def run_stream(stream: DataFrame, handler: BatchHandler, checkpoint: str,
               trigger: dict | None = None, name: str | None = None,
               until_caught_up: bool = True) -> StreamingQuery:
    """Start ``stream`` into ``handler`` with a checkpoint.

    ``trigger`` is ``DEFAULT_TRIGGER`` (a bounded run) unless given, e.g.
    ``{"processingTime": "5 seconds"}`` for fixed-interval micro-batches.  A bounded run
    returns when it has finished.  A fixed-interval run returns once everything available
    has been processed and the query has stopped when ``until_caught_up`` is true, and
    returns the running query otherwise.  Errors raised by the handler stop the query and are
    re-raised here.
    """
    trigger = trigger or DEFAULT_TRIGGER
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    elif until_caught_up:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        failure = query.exception()
        if failure is not None:
            raise failure
    return query
