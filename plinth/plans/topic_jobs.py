"""Bounded reads of the sensor topic and publishing device readings to it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.json_fields import FIELD_COUNTS, count_fields
from plinth.functions.sensor import sensor_message_json
from plinth.operators.parallelism import spread_input
from plinth.sources.tables import load_table, table_path
from plinth.sources.topic import TopicSpec, publish, read_topic
from plinth.workspace import job_folder


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Topic messages with key and value decoded from UTF-8 bytes to text."""
    return messages.select("topic", "partition", "offset", "timestamp",
                           F.col("key").cast("string").alias("key"),
                           F.col("value").cast("string").alias("value"))


def sensor_topic_snapshot(spark: SparkSession, data_dir: str,
                          spec: TopicSpec | None = None) -> DataFrame:
    """Every message of the sensor topic, earliest to latest, read once as a table."""
    spec = spec or TopicSpec.for_parquet(spark, table_path(data_dir, "sensor_messages"))
    return decoded_messages(read_topic(spark, spec))


def device_messages(devices: DataFrame) -> DataFrame:
    """One sensor message per device row, keyed by the device id as decimal text."""
    return devices.select(
        F.col("device_id").cast("string").alias("key"),
        sensor_message_json(F.col("device_id"), F.col("temp"), F.col("latitude"),
                            F.col("longitude"), F.col("timestamp")).alias("value"))


def sensor_publish_readings(spark: SparkSession, data_dir: str,
                            spec: TopicSpec | None = None) -> DataFrame:
    """Publish every device's reading to the sensor topic and read the messages back.

    Without a ``spec`` the target is a fresh Parquet topic folder for this run.  Kafka
    targets are written with acknowledgement from all in-sync replicas.
    """
    if spec is None:
        folder = job_folder(spark, "sensor_publish_readings", data_dir) + f"/{uuid.uuid4().hex}"
        spec = TopicSpec(topics="iot-sensors", transport="files", path=folder)
    publish(device_messages(load_table(spark, data_dir, "iot_devices")), spec, acks="all")
    return decoded_messages(read_topic(spark, spec)).select("key", "value")


def sensor_payload_fields(spark: SparkSession, data_dir: str,
                          spec: TopicSpec | None = None) -> DataFrame:
    """Every field that occurs in the topic's messages, by type: how often, first and last seen.

    Finds misspelt and mistyped fields.  Fields lie at any depth, which no column expression
    reaches, so messages are read in Arrow batches; each batch sends on one row per field and type.
    """
    spec = spec or TopicSpec.for_parquet(spark, table_path(data_dir, "sensor_messages"))
    messages = read_topic(spark, spec).select(F.col("value").cast("binary"), F.unix_micros("timestamp").alias("seen"))
    counts = spread_input(messages).mapInArrow(count_fields, FIELD_COUNTS)
    return counts.groupBy("path", "json_type").agg(
        F.sum("messages").alias("messages"), F.timestamp_micros(F.min("first")).alias("first_seen"),
        F.timestamp_micros(F.max("last")).alias("last_seen"))


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their names).

DECODED_MESSAGES_SQL = """SELECT topic, "partition", "offset", "timestamp",
       decode("key") AS "key", decode("value") AS "value"
FROM sensor_messages"""
