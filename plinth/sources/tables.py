"""Access to the domain tables, stored as one Parquet dataset per table in a data folder.

A data folder holds ``<name>.parquet`` for every table.  Reads are lazy; Catalyst prunes
columns and pushes filters into the Parquet scan, so callers select and filter freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The nine raw tables of the flights, devices, sensors, routes and shop domain.
DOMAIN_TABLES = (
    "flight_delays", "airport_codes", "color_tallies", "blog_posts", "iot_devices",
    "sensor_messages", "route_summaries", "shop_users", "shop_orders",
)

# Declared schema of a blog post (id, author, link, date text, views, campaign tags).
BLOG_POST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("published", T.StringType()),
    T.StructField("hits", T.IntegerType()),
    T.StructField("campaigns", T.ArrayType(T.StringType())),
])

# Declared record of an IoT device.
DEVICE_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("device_name", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("cca2", T.StringType()),
    T.StructField("cca3", T.StringType()),
    T.StructField("cn", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("scale", T.StringType()),
    T.StructField("temp", T.LongType()),
    T.StructField("humidity", T.LongType()),
    T.StructField("battery_level", T.LongType()),
    T.StructField("c02_level", T.LongType()),
    T.StructField("lcd", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

# The departure-delay file: every field is raw text.
FLIGHT_TEXT_SCHEMA = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("date", "delay", "distance", "origin", "destination")
])

# Columns of a message topic, as a Kafka source delivers them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir``, optionally under a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
