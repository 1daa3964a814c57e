"""Sensor topic stream jobs.

Every job reads the topic as a stream (Kafka, or Parquet message files standing in for
it), parses each micro-batch once (``plinth.functions.sensor``) and writes per-batch
output through an idempotent sink, under a checkpoint so that a restart resumes from the
saved position.  The registered form of each job runs the stream over everything
available, waits for it, and returns a batch read of the sink.

Results over the whole stream (latest reading per device, first delivery per reading, windowed
summaries, counts, distinct estimates) are kept as *mergeable partial aggregates* per
micro-batch and combined when read.  Late messages therefore land in the right group
however late they are, nothing is dropped by a watermark, and no per-key state has to fit
in executor memory; the combine is an ordinary partial-then-final aggregation.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.functions.dates import CALENDAR_MILLIS, epoch_millis_to_timestamp, format_epoch_millis_utc, \
    hour_bucket_utc
from plinth.functions.sensor import parse_sensor_messages, reading_columns
from plinth.operators.parallelism import spread_input
from plinth.plans.topic_jobs import device_messages
from plinth.sources.tables import load_table, table_path
from plinth.sources.topic import TopicSpec, publish, read_topic_stream
from plinth.streaming.sinks import BatchLog, CatalogTableSink, run_stream
from plinth.workspace import external_table, job_database, job_folder

WINDOW = "5 minutes"
LATE_AFTER_MS = 600_000
HOT_TEMPERATURE = 100
SKETCH_LG_K = 14
GAP_MS = 3_600_000
QUIET_SECONDS = 3600

POSITION = [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType())]
FLAT_SCHEMA = T.StructType(POSITION + [
    T.StructField("deviceId", T.StringType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("temperature", T.LongType()),
    T.StructField("time", T.StringType())])
QUARANTINE_SCHEMA = T.StructType(POSITION + [
    T.StructField("timestamp", T.TimestampType()), T.StructField("value", T.BinaryType()),
    T.StructField("reason", T.StringType())])
FIRST_DELIVERY = T.StructType([
    T.StructField("timestamp", T.TimestampType()), T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])
READING_KEY = [T.StructField("deviceId", T.StringType()), T.StructField("time", T.LongType()),
               T.StructField("temperature", T.LongType()),
               T.StructField("latitude", T.DoubleType()),
               T.StructField("longitude", T.DoubleType())]
DEDUP_PARTIAL = T.StructType(READING_KEY + [T.StructField("first", FIRST_DELIVERY),
                                            T.StructField("copies", T.LongType())])
LATEST_ORDER = T.StructType([
    T.StructField("time", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("temperature", T.LongType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())])
LATEST_PARTIAL = T.StructType([T.StructField("deviceId", T.StringType()),
                               T.StructField("latest", LATEST_ORDER),
                               T.StructField("readings", T.LongType())])
WINDOW_PARTIAL = T.StructType(READING_KEY + [T.StructField("window_start", T.TimestampType()),
                                             T.StructField("window_end", T.TimestampType())])
BAD_PARTIAL = T.StructType([T.StructField("topic", T.StringType()),
                            T.StructField("reason", T.StringType()),
                            T.StructField("messages", T.LongType())])
LATE_SCHEMA = T.StructType(POSITION + [
    T.StructField("deviceId", T.StringType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("broker_time", T.TimestampType()), T.StructField("lag_ms", T.LongType())])
SKETCH_PARTIAL = T.StructType([T.StructField("topic", T.StringType()),
                               T.StructField("hour", T.TimestampType()),
                               T.StructField("sketch", T.BinaryType())])
SPAN_PARTIAL = T.StructType([T.StructField("deviceId", T.StringType()), T.StructField("slot", T.LongType()),
                             T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])
HOT_SIGN = T.StructType(POSITION + [
    T.StructField("deviceId", T.StringType()), T.StructField("temperature", T.LongType()),
    T.StructField("silent_since", T.TimestampType()), T.StructField("slot", T.LongType())])
COUNTRY_PARTIAL = T.StructType([
    T.StructField("cn", T.StringType()), T.StructField("hour", T.TimestampType()),
    T.StructField("readings", T.LongType()), T.StructField("total", T.LongType()),
    T.StructField("highest", T.LongType())])
HOT_SCHEMA = T.StructType(POSITION + [
    T.StructField("deviceId", T.StringType()), T.StructField("temperature", T.LongType()),
    T.StructField("time", T.StringType())])


# --------------------------------------------------------------------------- batch shapes

def valid_readings(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())


def flat_readings(parsed: DataFrame) -> DataFrame:
    """Valid messages as flat rows with the event time rendered as UTC text."""
    return valid_readings(parsed).select(
        "topic", "partition", "offset", "deviceId", "latitude", "longitude", "temperature",
        format_epoch_millis_utc(F.col("time")).alias("time"))


def quarantined(parsed: DataFrame) -> DataFrame:
    """Invalid messages with their raw value, position and reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "value", "reason")


def dedup_partial(parsed: DataFrame) -> DataFrame:
    return valid_readings(parsed).groupBy(*reading_columns()).agg(
        F.min(F.struct("timestamp", "topic", "partition", "offset")).alias("first"),
        F.count("*").alias("copies"))


def dedup_merge(partials: DataFrame) -> DataFrame:
    """Partials merged into partials: earliest first delivery, summed copies."""
    return partials.groupBy(*reading_columns()).agg(
        F.min("first").alias("first"), F.sum("copies").cast("bigint").alias("copies"))


def dedup_combine(partials: DataFrame) -> DataFrame:
    """One row per distinct reading with its first delivery and number of copies."""
    merged = dedup_merge(partials)
    return merged.select(
        "deviceId", epoch_millis_to_timestamp(F.col("time")).alias("event_time"),
        "temperature", "latitude", "longitude",
        F.col("first.topic").alias("topic"), F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"), F.col("first.timestamp").alias("broker_time"),
        F.col("copies").cast("bigint").alias("copies"))


def latest_partial(parsed: DataFrame) -> DataFrame:
    order = F.struct(*LATEST_ORDER.fieldNames())
    return valid_readings(parsed).groupBy("deviceId").agg(
        F.max(order).alias("latest"), F.count("*").alias("readings"))


def latest_merge(partials: DataFrame) -> DataFrame:
    """Partials merged into partials: greatest reading, summed counts."""
    return partials.groupBy("deviceId").agg(
        F.max("latest").alias("latest"), F.sum("readings").cast("bigint").alias("readings"))


def latest_combine(partials: DataFrame) -> DataFrame:
    """One row per device: its reading of greatest time (ties: later delivery) and count."""
    return latest_columns(latest_merge(partials))


def latest_columns(merged: DataFrame) -> DataFrame:
    """Rows with one device each, with the fields of its latest reading as columns."""
    return merged.select(
        "deviceId", epoch_millis_to_timestamp(F.col("latest.time")).alias("event_time"),
        F.col("latest.temperature").alias("temperature"),
        F.col("latest.latitude").alias("latitude"), F.col("latest.longitude").alias("longitude"),
        F.col("latest.offset").alias("offset"), F.col("readings").cast("bigint").alias("readings"))


def window_partial(parsed: DataFrame, window: str = WINDOW) -> DataFrame:
    valid = valid_readings(parsed)
    win = F.window(epoch_millis_to_timestamp(F.col("time")), window)
    return (valid.select(*reading_columns(), win.start.alias("window_start"),
                         win.end.alias("window_end"))
            .dropDuplicates(reading_columns()))


def window_merge(partials: DataFrame) -> DataFrame:
    """Partials merged into partials: each distinct reading once."""
    return partials.dropDuplicates(reading_columns())


def window_combine(partials: DataFrame) -> DataFrame:
    """Per device and window: distinct readings and temperature mean, minimum, maximum."""
    distinct = window_merge(partials)
    return distinct.groupBy("deviceId", "window_start", "window_end").agg(
        F.count("*").alias("readings"), F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"))


def hourly_combine(partials: DataFrame) -> DataFrame:
    """Per device and UTC hour of event time: distinct readings and temperature summary."""
    distinct = window_merge(partials)
    hour_ms = F.col("time") - F.pmod(F.col("time"), F.lit(3_600_000))
    return distinct.groupBy("deviceId", epoch_millis_to_timestamp(hour_ms).alias("hour")).agg(
        F.count("*").alias("readings"), F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"))


def bad_partial(parsed: DataFrame) -> DataFrame:
    return (parsed.filter(F.col("reason").isNotNull()).groupBy("topic", "reason")
            .agg(F.count("*").alias("messages")))


def bad_combine(partials: DataFrame) -> DataFrame:
    """Messages per topic and reason; also merges partials into partials."""
    return partials.groupBy("topic", "reason").agg(
        F.sum("messages").cast("bigint").alias("messages"))


def late_arrivals(parsed: DataFrame, threshold_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Valid readings whose broker time trails their event time by more than the threshold."""
    lag = F.unix_millis(F.col("timestamp")) - F.col("time")
    return (valid_readings(parsed).withColumn("lag_ms", lag)
            .filter(F.col("lag_ms") > threshold_ms)
            .select("topic", "partition", "offset", "deviceId",
                    epoch_millis_to_timestamp(F.col("time")).alias("event_time"),
                    F.col("timestamp").alias("broker_time"), "lag_ms"))


def sketch_partial(parsed: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    return (valid_readings(parsed)
            .groupBy("topic", hour_bucket_utc(F.col("timestamp")).alias("hour"))
            .agg(F.hll_sketch_agg("deviceId", lg_k).alias("sketch")))


def sketch_combine(partials: DataFrame) -> DataFrame:
    """Per topic and broker hour: estimated distinct devices from the merged sketches."""
    return partials.groupBy("topic", "hour").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("devices"))


def hot_readings(parsed: DataFrame, threshold: int = HOT_TEMPERATURE) -> DataFrame:
    return valid_readings(parsed).filter(F.col("temperature") > threshold).select(
        "topic", "partition", "offset", "deviceId", "temperature",
        format_epoch_millis_utc(F.col("time")).alias("time"))


def span_partial(parsed: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """First and last reading of each device in every slot of ``gap_ms`` milliseconds.

    Two readings in one slot are less than ``gap_ms`` apart, so no gap lies inside a slot and its
    first and last reading are all that gaps need, however many readings it holds.
    """
    timed = valid_readings(parsed).filter(F.col("time").between(*CALENDAR_MILLIS))
    slot = F.floor(F.col("time") / F.lit(gap_ms)).cast("bigint")
    return timed.groupBy("deviceId", slot.alias("slot")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"))


def span_merge(partials: DataFrame) -> DataFrame:
    """Partials merged into partials: earliest first and latest last reading of each slot."""
    return partials.groupBy("deviceId", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))


def span_gaps(partials: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Neighbouring readings of a device that are more than ``gap_ms`` apart."""
    before = F.lag("last").over(Window.partitionBy("deviceId").orderBy("slot"))
    return (span_merge(partials).withColumn("before", before)
            .withColumn("gap_ms", F.col("first") - F.col("before")).filter(F.col("gap_ms") > gap_ms)
            .select("deviceId", epoch_millis_to_timestamp(F.col("before")).alias("gap_start"),
                    epoch_millis_to_timestamp(F.col("first")).alias("gap_end"), "gap_ms"))


def country_partial(parsed: DataFrame, devices: DataFrame) -> DataFrame:
    """Readings and temperature figures per country and UTC hour of one batch.

    Readings are reduced to one row per device and hour before the device list is joined, so a busy
    device costs the join no more than any other.
    """
    timed = valid_readings(parsed).filter(F.col("time").between(*CALENDAR_MILLIS))
    hour_ms = F.col("time") - F.pmod(F.col("time"), F.lit(3_600_000))
    figures = timed.groupBy("deviceId", epoch_millis_to_timestamp(hour_ms).alias("hour")).agg(
        F.count("*").alias("readings"), F.sum("temperature").alias("total"),
        F.max("temperature").alias("highest"))
    places = devices.select(F.col("device_id").cast("string").alias("deviceId"), "cn")
    return country_merge(figures.join(places, "deviceId"))


def country_merge(partials: DataFrame) -> DataFrame:
    """Partials merged into partials: summed counts and temperatures, highest temperature."""
    return partials.groupBy("cn", "hour").agg(
        F.sum("readings").alias("readings"), F.sum("total").alias("total"), F.max("highest").alias("highest"))


# --------------------------------------------------------------------------- running

def sensor_topic(spark: SparkSession, data_dir: str) -> TopicSpec:
    """The sensor topic of a data folder: its ``sensor_messages`` Parquet messages."""
    return TopicSpec.for_parquet(spark, table_path(data_dir, "sensor_messages"))


# A logged output: its schema and the function that makes its rows from a parsed batch.
Output = tuple[T.StructType, Callable[[DataFrame], DataFrame]]


def run_logged(spark: SparkSession, spec: TopicSpec, folder: str,
               outputs: dict[str, Output], trigger: dict | None = None,
               need_location: bool = True) -> dict[str, BatchLog]:
    """Stream the topic, parse each batch once and log every output per batch.

    Empty batches are recognised from one source row and write nothing.  The parsed batch
    is persisted so that several outputs read the source once, and so that filters on the
    parse result are not pushed below the parse (which would repeat it inside every
    check).  Without ``need_location`` a reading counts whatever its location holds.
    """
    logs = {name: BatchLog(f"{folder}/{name}", schema) for name, (schema, _) in outputs.items()}

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():  # one row from the source decides; nothing is parsed
            return
        parsed = parse_sensor_messages(spread_input(batch), need_location).persist()
        try:
            for name, (_, rows) in outputs.items():
                logs[name].write(rows(parsed), batch_id)
        finally:
            parsed.unpersist()

    run_stream(read_topic_stream(spark, spec), handle, f"{folder}/checkpoint", trigger)
    return logs


def _folder(spark: SparkSession, job: str, spec: TopicSpec, *params: object) -> str:
    return job_folder(spark, job, spec.identity(), *params)


# --------------------------------------------------------------------------- the jobs

def sensor_stream_flatten(spark: SparkSession, data_dir: str, spec: TopicSpec | None = None,
                          table: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Flat readings of every valid message; invalid ones quarantined raw with position.

    The readings land in ``table`` (by default ``readings`` in this job's database), an
    external table over the per-batch folders the stream writes, partitioned by batch id;
    it is re-attached, with any new batches, after every run.
    """
    spec = spec or sensor_topic(spark, data_dir)
    logs = run_logged(spark, spec, _folder(spark, "sensor_stream_flatten", spec), {
        "readings": (FLAT_SCHEMA, flat_readings),
        "quarantine": (QUARANTINE_SCHEMA, quarantined),
    }, trigger)
    if table is None:
        table = f"{job_database(spark, 'sensor_stream_flatten', spec.identity())}.readings"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FLAT_SCHEMA.fields)
    external_table(spark, table, f"{columns}, batch_id BIGINT", logs["readings"].path,
                   "batch_id")
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*FLAT_SCHEMA.fieldNames())


def sensor_quarantined_messages(spark: SparkSession, data_dir: str,
                                spec: TopicSpec | None = None,
                                trigger: dict | None = None) -> DataFrame:
    """Messages that cannot become readings: position, broker time, payload text, reason.

    Runs with its own checkpoint, so it can run alongside the flattening stream (which
    keeps the same quarantine next to its readings).
    """
    spec = spec or sensor_topic(spark, data_dir)
    logs = run_logged(spark, spec, _folder(spark, "sensor_quarantined_messages", spec),
                      {"quarantine": (QUARANTINE_SCHEMA, quarantined)}, trigger)
    return logs["quarantine"].read(spark).select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_time"),
        F.col("value").cast("string").alias("value"), "reason")


def sensor_stream_to_database(spark: SparkSession, data_dir: str,
                              spec: TopicSpec | None = None, table: str | None = None,
                              trigger: dict | None = None) -> DataFrame:
    """Flat readings written batch by batch into a catalog table, once per message."""
    spec = spec or sensor_topic(spark, data_dir)
    folder = _folder(spark, "sensor_stream_to_database", spec)
    if table is None:
        table = f"{job_database(spark, 'sensor_stream_to_database', spec.identity())}.readings"
    sink = CatalogTableSink(table, FLAT_SCHEMA, f"{folder}/table")
    sink.ensure(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Persisting the parsed batch keeps the validity filter from being pushed below
        # the parse, which would repeat the JSON parse inside every check.
        if batch.isEmpty():
            return
        parsed = parse_sensor_messages(spread_input(batch)).persist()
        try:
            sink.write(flat_readings(parsed), batch_id)
        finally:
            parsed.unpersist()

    run_stream(read_topic_stream(spark, spec), handle, f"{folder}/checkpoint", trigger)
    return sink.read(spark)


def sensor_readings_dedup(spark: SparkSession, data_dir: str, spec: TopicSpec | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Each distinct reading once, described by its first delivery, with its copy count."""
    spec = spec or sensor_topic(spark, data_dir)
    logs = run_logged(spark, spec, _folder(spark, "sensor_readings_dedup", spec),
                      {"partials": (DEDUP_PARTIAL, dedup_partial)}, trigger)
    return dedup_combine(logs["partials"].read(spark))


def sensor_device_latest(spark: SparkSession, data_dir: str, spec: TopicSpec | None = None,
                         table: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Latest reading per device, current while the stream runs.

    Every batch adds its latest reading and number of readings per device to ``<table>_updates``;
    ``table``, by default ``latest`` in this job's database, is a view of them with one row per device.
    """
    spec = spec or sensor_topic(spark, data_dir)
    folder = _folder(spark, "sensor_device_latest", spec)
    if table is None:
        table = f"{job_database(spark, 'sensor_device_latest', spec.identity())}.latest"
    updates = CatalogTableSink(f"{table}_updates", LATEST_PARTIAL, f"{folder}/updates")
    updates.ensure(spark)
    spark.sql(f"""CREATE OR REPLACE VIEW {table} AS
                  SELECT deviceId, max(latest) AS latest, sum(readings) AS readings
                  FROM {updates.table} GROUP BY deviceId""")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        parsed = parse_sensor_messages(spread_input(batch)).persist()
        try:
            updates.write(latest_partial(parsed), batch_id)
        finally:
            parsed.unpersist()

    run_stream(read_topic_stream(spark, spec), handle, f"{folder}/checkpoint", trigger)
    return latest_columns(spark.table(table))


def _window_log(spark: SparkSession, spec: TopicSpec, job: str, window: str,
                trigger: dict | None) -> BatchLog:
    logs = run_logged(spark, spec, _folder(spark, job, spec, window),
                      {"partials": (WINDOW_PARTIAL, lambda p: window_partial(p, window))}, trigger)
    return logs["partials"]


def sensor_window_averages(spark: SparkSession, data_dir: str, spec: TopicSpec | None = None,
                           window: str = WINDOW, trigger: dict | None = None) -> DataFrame:
    """Per device and tumbling event-time window: distinct readings and temperature summary.

    Readings outside the years 1 to 9999 have no window.
    """
    spec = spec or sensor_topic(spark, data_dir)
    log = _window_log(spark, spec, "sensor_window_averages", window, trigger)
    return window_combine(log.read(spark))


def sensor_device_hourly_rollup(spark: SparkSession, data_dir: str,
                                spec: TopicSpec | None = None,
                                trigger: dict | None = None) -> DataFrame:
    """Per device and UTC hour: distinct readings and temperature mean, minimum, maximum.

    Rolled up from the same distinct-reading partials the window job logs, so copies count
    once and late readings land in their hour; it keeps its own checkpoint.
    """
    spec = spec or sensor_topic(spark, data_dir)
    log = _window_log(spark, spec, "sensor_device_hourly_rollup", WINDOW, trigger)
    return hourly_combine(log.read(spark))


def sensor_bad_messages(spark: SparkSession, data_dir: str, spec: TopicSpec | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Messages that cannot become readings, per topic and first failing reason."""
    spec = spec or sensor_topic(spark, data_dir)
    logs = run_logged(spark, spec, _folder(spark, "sensor_bad_messages", spec),
                      {"partials": (BAD_PARTIAL, bad_partial)}, trigger)
    return bad_combine(logs["partials"].read(spark))


def sensor_late_arrivals(spark: SparkSession, data_dir: str, spec: TopicSpec | None = None,
                         threshold_ms: int = LATE_AFTER_MS,
                         trigger: dict | None = None) -> DataFrame:
    """Valid readings that reached the broker more than ``threshold_ms`` after measurement."""
    spec = spec or sensor_topic(spark, data_dir)
    logs = run_logged(spark, spec, _folder(spark, "sensor_late_arrivals", spec, threshold_ms),
                      {"late": (LATE_SCHEMA, lambda p: late_arrivals(p, threshold_ms))},
                      trigger)
    return logs["late"].read(spark)


def sensor_distinct_devices_approx(spark: SparkSession, data_dir: str,
                                   spec: TopicSpec | None = None, lg_k: int = SKETCH_LG_K,
                                   trigger: dict | None = None) -> DataFrame:
    """Estimated distinct devices per topic and broker hour, from merged HLL sketches."""
    spec = spec or sensor_topic(spark, data_dir)
    logs = run_logged(spark, spec, _folder(spark, "sensor_distinct_devices_approx", spec, lg_k),
                      {"sketches": (SKETCH_PARTIAL, lambda p: sketch_partial(p, lg_k))}, trigger)
    return sketch_combine(logs["sketches"].read(spark))


def sensor_hot_readings(spark: SparkSession, data_dir: str, spec: TopicSpec | None = None,
                        threshold: int = HOT_TEMPERATURE,
                        trigger: dict | None = None) -> DataFrame:
    """Alerts: valid readings hotter than ``threshold``, each message once across restarts."""
    spec = spec or sensor_topic(spark, data_dir)
    logs = run_logged(spark, spec, _folder(spark, "sensor_hot_readings", spec, threshold),
                      {"alerts": (HOT_SCHEMA, lambda p: hot_readings(p, threshold))}, trigger)
    return logs["alerts"].read(spark)


def sensor_device_gaps(spark: SparkSession, data_dir: str, spec: TopicSpec | None = None,
                       gap_ms: int = GAP_MS, trigger: dict | None = None) -> DataFrame:
    """Stretches of more than ``gap_ms`` milliseconds in which a device sent no reading.

    Shows which devices fell silent, and when.  A late reading closes or splits its gap.
    """
    spec = spec or sensor_topic(spark, data_dir)
    logs = run_logged(spark, spec, _folder(spark, "sensor_device_gaps", spec, gap_ms),
                      {"spans": (SPAN_PARTIAL, lambda p: span_partial(p, gap_ms))}, trigger)
    return span_gaps(logs["spans"].read(spark), gap_ms)


def sensor_silence_alerts(spark: SparkSession, data_dir: str, spec: TopicSpec | None = None,
                          threshold: int = HOT_TEMPERATURE, quiet_seconds: int = QUIET_SECONDS,
                          table: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Hot readings after which their device was not heard from for ``quiet_seconds``.

    Every batch adds its hot readings, and when each device was first and last heard in every slot of
    ``quiet_seconds``; the next sign of life after a reading is then the last in its slot or the first
    in the next one.  ``table`` (by default ``alerts`` in this job's database) is a view of both that
    is current while the stream runs.  Only the broker's time counts.
    """
    spec = spec or sensor_topic(spark, data_dir)
    folder = _folder(spark, "sensor_silence_alerts", spec, threshold, quiet_seconds)
    if table is None:
        table = f"{job_database(spark, 'sensor_silence_alerts', spec.identity(), threshold, quiet_seconds)}.alerts"
    quiet = quiet_seconds * 1_000_000
    heard = CatalogTableSink(f"{table}_heard", SPAN_PARTIAL, f"{folder}/heard")
    hot = CatalogTableSink(f"{table}_hot", HOT_SIGN, f"{folder}/hot")
    for sink in (heard, hot):
        sink.ensure(spark)
    spark.sql(f"""CREATE OR REPLACE VIEW {table} AS
        WITH slots AS (SELECT deviceId, slot, min(first) AS first, max(last) AS last
                       FROM {heard.table} WHERE deviceId IS NOT NULL GROUP BY deviceId, slot)
        SELECT h.topic, h.partition, h.offset, h.deviceId, h.temperature, h.silent_since
        FROM {hot.table} h JOIN slots s ON s.deviceId = h.deviceId AND s.slot = h.slot
        LEFT JOIN slots n ON n.deviceId = h.deviceId AND n.slot = h.slot + 1
        WHERE s.last = unix_micros(h.silent_since) AND (n.first IS NULL OR n.first > s.last + {quiet})
          AND s.last + {quiet} < (SELECT max(last) FROM {heard.table})""")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        at = F.unix_micros("timestamp")
        parsed = parse_sensor_messages(spread_input(batch)).withColumn(
            "slot", F.floor(at / F.lit(quiet)).cast("bigint")).persist()
        try:
            # Invalid messages are no sign of a device, but they show how late it is.
            device = F.when(F.col("reason").isNull(), F.col("deviceId")).alias("deviceId")
            heard.write(parsed.groupBy(device, "slot").agg(F.min(at).alias("first"), F.max(at).alias("last")), batch_id)
            hot.write(valid_readings(parsed).filter(F.col("temperature") > threshold).withColumnRenamed(
                "timestamp", "silent_since"), batch_id)
        finally:
            parsed.unpersist()

    run_stream(read_topic_stream(spark, spec), handle, f"{folder}/checkpoint", trigger)
    return spark.table(table)



def country_temperatures(spark: SparkSession, devices: DataFrame, spec: TopicSpec,
                         trigger: dict | None = None) -> DataFrame:
    """Hourly temperature figures per country from a topic of device readings.

    The country comes from the device list.  Running it again over the same topic takes up where
    it stopped and counts each message once.
    """
    logs = run_logged(spark, spec, _folder(spark, "device_stream_by_country", spec),
                      {"figures": (COUNTRY_PARTIAL, lambda p: country_partial(p, devices))},
                      trigger, need_location=False)
    merged = country_merge(logs["figures"].read(spark))
    return merged.select("cn", "hour", "readings", (F.col("total") / F.col("readings")).alias("avg_temperature"),
                         F.col("highest").alias("max_temperature"))


def device_stream_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every device's reading to a new topic and follow temperatures per country and hour."""
    devices = load_table(spark, data_dir, "iot_devices")
    folder = job_folder(spark, "device_readings", data_dir) + f"/{uuid.uuid4().hex}"
    spec = TopicSpec(topics="iot-sensors", transport="files", path=folder)
    publish(device_messages(devices), spec)
    return country_temperatures(spark, devices, spec)


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their names).  Tests
# compare the jobs above with these statements; parameters are the jobs' defaults.

_PARSED_MESSAGES = """parsed AS (
  SELECT topic, "partition", "offset", "timestamp", v,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN NOT coalesce(json_valid(v), false) THEN 'malformed_json'
              WHEN json_type(v) <> 'OBJECT' THEN 'malformed_json'
              WHEN coalesce(json_type(v, '$.data'), '') <> 'OBJECT' THEN 'no_data'
              WHEN coalesce(json_type(v, '$.data.deviceId'), '') <> 'VARCHAR'
                OR coalesce(json_type(v, '$.data.temperature'), '') NOT IN ('BIGINT', 'UBIGINT')
                OR coalesce(json_type(v, '$.data.location'), '') <> 'OBJECT'
                OR coalesce(json_type(v, '$.data.location.latitude'), '')
                     NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR coalesce(json_type(v, '$.data.location.longitude'), '')
                     NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR coalesce(json_type(v, '$.data.time'), '') NOT IN ('BIGINT', 'UBIGINT')
              THEN 'bad_field' END AS reason
  FROM (SELECT *, decode(value) AS v FROM sensor_messages)),
readings AS (
  SELECT topic, "partition", "offset", "timestamp",
         json_extract_string(v, '$.data.deviceId') AS deviceId,
         CAST(json_extract(v, '$.data.temperature') AS BIGINT) AS temperature,
         CAST(json_extract(v, '$.data.location.latitude') AS DOUBLE) AS latitude,
         CAST(json_extract(v, '$.data.location.longitude') AS DOUBLE) AS longitude,
         CAST(json_extract(v, '$.data.time') AS BIGINT) AS time
  FROM parsed WHERE reason IS NULL)"""
_UTC_TEXT = "strftime(make_timestamp(time * 1000), '%Y-%m-%d %H:%M:%S') || 'Z'"
_EVENT_TIME = "timezone('UTC', make_timestamp(time * 1000))"

FLAT_READINGS_SQL = f"""WITH {_PARSED_MESSAGES}
SELECT topic, "partition", "offset", deviceId, latitude, longitude, temperature,
       {_UTC_TEXT} AS time
FROM readings"""

FIRST_DELIVERIES_SQL = f"""WITH {_PARSED_MESSAGES},
grouped AS (
  SELECT deviceId, time, temperature, latitude, longitude,
         min({{'ts': "timestamp", 'topic': topic, 'p': "partition", 'o': "offset"}}) AS f,
         count(*) AS copies
  FROM readings GROUP BY deviceId, time, temperature, latitude, longitude)
SELECT deviceId, {_EVENT_TIME} AS event_time, temperature, latitude, longitude,
       f.topic AS topic, f.p AS "partition", f.o AS "offset", f.ts AS broker_time, copies
FROM grouped"""

LATEST_DEVICE_READINGS_SQL = f"""WITH {_PARSED_MESSAGES},
grouped AS (
  SELECT deviceId,
         max({{'time': time, 'ts': "timestamp", 'topic': topic, 'p': "partition",
               'o': "offset", 'temperature': temperature, 'latitude': latitude,
               'longitude': longitude}}) AS l,
         count(*) AS readings
  FROM readings GROUP BY deviceId)
SELECT deviceId, timezone('UTC', make_timestamp(l.time * 1000)) AS event_time,
       l.temperature AS temperature, l.latitude AS latitude, l.longitude AS longitude,
       l.o AS "offset", readings
FROM grouped"""

WINDOW_AVERAGES_SQL = f"""WITH {_PARSED_MESSAGES},
distinct_readings AS (
  SELECT DISTINCT deviceId, time, temperature, latitude, longitude FROM readings),
windowed AS (
  SELECT deviceId, temperature, (time // 300000) * 300000 AS start_ms FROM distinct_readings)
SELECT deviceId, timezone('UTC', make_timestamp(start_ms * 1000)) AS window_start,
       timezone('UTC', make_timestamp((start_ms + 300000) * 1000)) AS window_end,
       count(*) AS readings, avg(temperature) AS avg_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM windowed GROUP BY deviceId, start_ms"""

QUARANTINED_MESSAGES_SQL = f"""WITH {_PARSED_MESSAGES}
SELECT topic, "partition", "offset", "timestamp" AS broker_time, v AS "value", reason
FROM parsed WHERE reason IS NOT NULL"""

HOURLY_ROLLUP_SQL = f"""WITH {_PARSED_MESSAGES},
distinct_readings AS (
  SELECT DISTINCT deviceId, time, temperature, latitude, longitude FROM readings)
SELECT deviceId, timezone('UTC', make_timestamp((time // 3600000) * 3600000 * 1000)) AS hour,
       count(*) AS readings, avg(temperature) AS avg_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM distinct_readings GROUP BY deviceId, time // 3600000"""

BAD_MESSAGE_COUNTS_SQL = f"""WITH {_PARSED_MESSAGES}
SELECT topic, reason, count(*) AS messages FROM parsed WHERE reason IS NOT NULL
GROUP BY topic, reason"""

LATE_ARRIVALS_SQL = f"""WITH {_PARSED_MESSAGES}
SELECT topic, "partition", "offset", deviceId, {_EVENT_TIME} AS event_time,
       "timestamp" AS broker_time, epoch_ms("timestamp") - time AS lag_ms
FROM readings WHERE epoch_ms("timestamp") - time > 600000"""

HOT_READINGS_SQL = f"""WITH {_PARSED_MESSAGES}
SELECT topic, "partition", "offset", deviceId, temperature, {_UTC_TEXT} AS time
FROM readings WHERE temperature > 100"""

DEVICE_GAPS_SQL = f"""WITH {_PARSED_MESSAGES},
times AS (SELECT DISTINCT deviceId, time FROM readings),
steps AS (SELECT deviceId, time, lag(time) OVER (PARTITION BY deviceId ORDER BY time) AS before FROM times)
SELECT deviceId, timezone('UTC', make_timestamp(before * 1000)) AS gap_start, {_EVENT_TIME} AS gap_end,
       time - before AS gap_ms
FROM steps WHERE time - before > 3600000"""

COUNTRY_TEMPERATURES_SQL = """SELECT cn,
       timezone('UTC', make_timestamp(("timestamp" // 3600000) * 3600000 * 1000)) AS hour,
       count(*) AS readings, avg(temp) AS avg_temperature, max(temp) AS max_temperature
FROM iot_devices WHERE temp IS NOT NULL GROUP BY cn, "timestamp" // 3600000"""

SILENCE_ALERTS_SQL = f"""WITH {_PARSED_MESSAGES}
SELECT topic, "partition", "offset", deviceId, temperature, "timestamp" AS silent_since FROM readings r
WHERE temperature > 100 AND "timestamp" + INTERVAL 1 HOUR < (SELECT max("timestamp") FROM sensor_messages)
  AND NOT EXISTS (SELECT 1 FROM readings x WHERE x.deviceId = r.deviceId AND x."timestamp" > r."timestamp"
                  AND x."timestamp" <= r."timestamp" + INTERVAL 1 HOUR)"""
