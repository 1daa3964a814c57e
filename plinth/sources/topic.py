"""Message topics: Kafka in deployment, or a folder of Parquet message files.

Both transports yield the Kafka source's columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``), so every job downstream of a
topic is the same code whichever transport feeds it.

* ``TopicSpec(transport="kafka", servers=..., topics="a,b")`` reads with the Kafka source,
  from the earliest offsets unless told otherwise.
* ``TopicSpec(transport="files", path=folder, glob=pattern)`` reads Parquet message files;
  as a stream each new file is a new slice of the topic, bounded by ``max_files_per_batch``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.sources.tables import TOPIC_SCHEMA
from plinth.workspace import is_directory


@dataclass(frozen=True)
class TopicSpec:
    """Where messages live and how to read them.

    ``topics`` names the wanted topics, separated by commas; by default all are read.  A stream
    takes at most ``max_files_per_batch`` files or ``max_messages_per_batch`` Kafka messages at a
    time, so a backlog of any size is worked off in batches of bounded size.
    """

    topics: str | None = None
    transport: str = "files"
    path: str | None = None
    glob: str | None = None
    servers: str | None = None
    starting_offsets: str = "earliest"
    max_files_per_batch: int = 256
    max_messages_per_batch: int = 10_000_000
    options: dict[str, str] = field(default_factory=dict)
    # Keeps the outputs (and checkpoints) of separate consumers of one topic apart.
    label: str = ""

    def topic_list(self) -> list[str]:
        return [t.strip() for t in (self.topics or "").split(",") if t.strip()]

    def identity(self) -> str:
        return (f"{self.transport}|{self.servers}|{self.path}|{self.glob}|{self.topics}"
                f"|{self.label}")

    @staticmethod
    def for_parquet(spark: SparkSession, path: str, topics: str | None = None,
                    **kwargs) -> "TopicSpec":
        """A topic stored as Parquet: a folder of message files, or a single file.

        A stream source watches a folder, so a single file is read as its folder narrowed
        by a file-name filter.
        """
        path = path.rstrip("/")
        if not is_directory(spark, path):
            folder, _, name = path.rpartition("/")
            return TopicSpec(topics=topics, transport="files", path=folder, glob=name, **kwargs)
        return TopicSpec(topics=topics, transport="files", path=path, **kwargs)



def _kafka_reader(reader, spec: TopicSpec, parallelism: int):
    """Kafka source for ``spec``.

    Offset ranges are split so that a batch has at least as many partitions as the cluster
    has cores (``minPartitions``), which keeps JSON parsing parallel without a shuffle even
    when the topic has few partitions; ``spec.options`` may override it.
    """
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", spec.servers)
              .option(*(("subscribe", spec.topics) if spec.topics else ("subscribePattern", ".*")))
              .option("startingOffsets", spec.starting_offsets)
              .option("minPartitions", str(parallelism)))
    for key, value in spec.options.items():
        reader = reader.option(key, value)
    return reader


def _files_reader(reader, spec: TopicSpec):
    reader = reader.schema(TOPIC_SCHEMA)
    if spec.glob:
        reader = reader.option("pathGlobFilter", spec.glob)
    for key, value in spec.options.items():
        reader = reader.option(key, value)
    return reader


def _only_topics(df: DataFrame, spec: TopicSpec) -> DataFrame:
    return df.filter(F.col("topic").isin(spec.topic_list())) if spec.topics else df


def read_topic(spark: SparkSession, spec: TopicSpec) -> DataFrame:
    """The whole topic, earliest to latest, as a bounded table."""
    if spec.transport == "kafka":
        reader = _kafka_reader(spark.read, spec, spark.sparkContext.defaultParallelism) \
            .option("endingOffsets", "latest")
        return reader.load().select(*TOPIC_SCHEMA.fieldNames())
    return _only_topics(_files_reader(spark.read, spec).parquet(spec.path), spec)


def read_topic_stream(spark: SparkSession, spec: TopicSpec) -> DataFrame:
    """The topic as an unbounded stream starting at ``spec.starting_offsets``."""
    if spec.transport == "kafka":
        reader = _kafka_reader(spark.readStream.option("maxOffsetsPerTrigger", spec.max_messages_per_batch),
                               spec, spark.sparkContext.defaultParallelism)
        return reader.load().select(*TOPIC_SCHEMA.fieldNames())
    reader = _files_reader(spark.readStream.option("maxFilesPerTrigger", spec.max_files_per_batch), spec)
    return _only_topics(reader.parquet(spec.path), spec)


def publish(df: DataFrame, spec: TopicSpec, acks: str = "all") -> None:
    """Append messages (``key``, ``value`` and optionally ``topic``) to the topic.

    Kafka writes wait for ``acks`` (all in-sync replicas by default).  The Parquet stand-in
    appends one file set per call, laid out like the messages a Kafka source returns.
    """
    target = spec.topic_list()[0]
    if "topic" not in df.columns:
        df = df.withColumn("topic", F.lit(target))
    if spec.transport == "kafka":
        writer = (df.select("key", "value", "topic").write.format("kafka")
                  .option("kafka.bootstrap.servers", spec.servers)
                  .option("kafka.acks", acks))
        for key, value in spec.options.items():
            writer = writer.option(key, value)
        writer.save()
        return
    (df.select(F.col("key").cast("binary"), F.col("value").cast("binary"), "topic")
     .write.mode("append").parquet(spec.path))


def publish_stream(stream: DataFrame, spec: TopicSpec, checkpoint: str,
                   trigger: dict | None = None, acks: str = "all"):
    """Continuously publish a stream of messages (``key``, ``value``) to the topic.

    Kafka receives each micro-batch with acknowledgement from all in-sync replicas; the
    Parquet stand-in uses the file sink, whose commit log makes the output exactly once.
    Returns the started query (waited for when the trigger is bounded).
    """
    target = spec.topic_list()[0]
    if "topic" not in stream.columns:
        stream = stream.withColumn("topic", F.lit(target))
    messages = stream.select(F.col("key").cast("binary"), F.col("value").cast("binary"), "topic")
    if spec.transport == "kafka":
        writer = (messages.writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", spec.servers).option("kafka.acks", acks))
        for key, value in spec.options.items():
            writer = writer.option(key, value)
    else:
        writer = messages.writeStream.format("parquet").option("path", spec.path)
    trigger = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query
