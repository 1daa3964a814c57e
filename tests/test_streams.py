"""Sensor stream jobs: parsing, several micro-batches, restarts and replays.

Messages below are made up for the tests; they mimic the sensor topic, dirty ones included.
"""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plinth.functions.sensor import parse_sensor_messages
from plinth.sources.tables import TOPIC_SCHEMA
from plinth.sources.topic import TopicSpec
from plinth.streaming import sensor_jobs
from plinth.streaming.sinks import BatchLog, CatalogTableSink
from plinth.plans.topic_jobs import device_messages


def message(device, temp, lat, lon, time_ms):
    return json.dumps({"data": {"deviceId": device, "temperature": temp,
                                "location": {"latitude": lat, "longitude": lon},
                                "time": time_ms}})


BASE = 1772323200000  # 2026-03-01 00:00:00 UTC in epoch milliseconds

GOOD = message("d1", 5, 1.0, 2.0, BASE)

DIRTY = [
    (None, "null_value"),
    ('{"data":{"deviceId":"d1","temperature":5', "malformed_json"),
    ("[1, 2]", "malformed_json"),
    ('{"data":{"deviceId":"d1"}} trailing', "malformed_json"),
    (GOOD + " {}", "malformed_json"),
    (GOOD + "}", "malformed_json"),
    (GOOD + " junk }", "malformed_json"),
    (GOOD + ',{"a":1}', "malformed_json"),
    ('{"device":"d1","status":"boot"}', "no_data"),
    ('{"data":5}', "no_data"),
    ('{"data":{"deviceId":"d1","temperature":"55","location":{"latitude":1,"longitude":2},'
     '"time":1}}', "bad_field"),
    ('{"data":{"deviceId":"d1","temperaure":55,"location":{"latitude":1,"longitude":2},'
     '"time":1}}', "bad_field"),
    ('{"data":{"deviceId":"d1","temperature":55,"location":null,"time":1}}', "bad_field"),
    ('{"data":{"deviceId":7,"temperature":55,"location":{"latitude":1,"longitude":2},'
     '"time":1}}', "bad_field"),
    ('{"data":{"deviceId":"d1","temperature":55.5,"location":{"latitude":1,"longitude":2},'
     '"time":1}}', "bad_field"),
    ('{"data":{"deviceId":"d1","temperature":55,"location":{"latitude":1,"longtitude":2},'
     '"time":1}}', "bad_field"),
    ('{"data":{"deviceId":"d1","temperature":55,"location":{"latitude":1.5e1,"longitude":-2},'
     '"time":1,"extra":"' + "x" * 3000 + '"}}', None),
]


def test_parse_classifies_dirty_messages(spark):
    rows = [(None if v is None else v.encode(), "t", 0, i, dt.datetime(2026, 3, 1), 0)
            for i, (v, _) in enumerate(DIRTY)]
    df = spark.createDataFrame([(None, *r) for r in rows], TOPIC_SCHEMA)
    parsed = parse_sensor_messages(df).orderBy("offset").collect()
    assert [r["reason"] for r in parsed] == [reason for _, reason in DIRTY]
    valid = parsed[-1]
    assert (valid["deviceId"], valid["temperature"], valid["latitude"], valid["longitude"],
            valid["time"]) == ("d1", 55, 15.0, -2.0, 1)


def write_topic_file(spark, folder, rows):
    """Append one Parquet file of messages (value text, topic, partition, offset, broker ms)."""
    data = [(None, None if v is None else v.encode(), topic, part, off,
             dt.datetime.fromtimestamp(ts / 1000, dt.timezone.utc).replace(tzinfo=None), 0)
            for v, topic, part, off, ts in rows]
    spark.createDataFrame(data, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def batches():
    """Three slices of a topic: a redelivered copy, a late reading, a bad message."""
    first = [(message("a", 20, 1.0, 2.0, BASE), "iot-sensors", 0, 0, BASE + 500),
             (message("b", 120, 3.0, 4.0, BASE + 1000), "iot-sensors", 1, 0, BASE + 1500),
             ('{"data"', "iot-sensors", 1, 1, BASE + 1600)]
    second = [(message("a", 20, 1.0, 2.0, BASE), "iot-sensors-replay", 0, 0, BASE + 9000),
              (message("a", 30, 1.0, 2.0, BASE + 400000), "iot-sensors", 0, 1, BASE + 400100)]
    third = [(message("a", 10, 1.0, 2.0, BASE + 100), "iot-sensors", 0, 2, BASE + 3_700_000),
             (None, "iot-sensors", 2, 0, BASE + 3_700_001)]
    return [first, second, third]


def spec_for(folder):
    return TopicSpec(transport="files", path=folder, max_files_per_batch=1)


@pytest.fixture()
def topic(spark, scratch):
    folder = f"{scratch}/topic"
    for rows in batches():
        write_topic_file(spark, folder, rows)
    return folder


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_streamed_results_equal_one_batch_results(spark, topic, scratch):
    spec = spec_for(topic)
    everything = parse_sensor_messages(spark.read.schema(TOPIC_SCHEMA).parquet(topic))
    cases = [
        (sensor_jobs.sensor_stream_flatten, sensor_jobs.flat_readings(everything)),
        (sensor_jobs.sensor_readings_dedup,
         sensor_jobs.dedup_combine(sensor_jobs.dedup_partial(everything))),
        (sensor_jobs.sensor_device_latest,
         sensor_jobs.latest_combine(sensor_jobs.latest_partial(everything))),
        (sensor_jobs.sensor_window_averages,
         sensor_jobs.window_combine(sensor_jobs.window_partial(everything))),
        (sensor_jobs.sensor_bad_messages,
         sensor_jobs.bad_combine(sensor_jobs.bad_partial(everything))),
        (sensor_jobs.sensor_late_arrivals, sensor_jobs.late_arrivals(everything)),
        (sensor_jobs.sensor_hot_readings, sensor_jobs.hot_readings(everything)),
        (sensor_jobs.sensor_stream_to_database, sensor_jobs.flat_readings(everything)),
    ]
    for job, expected in cases:
        assert rows_of(job(spark, scratch, spec=spec)) == rows_of(expected), job.__name__


def test_dedup_keeps_first_delivery_and_counts_copies(spark, topic, scratch):
    rows = sensor_jobs.sensor_readings_dedup(spark, scratch, spec=spec_for(topic)).collect()
    first = [r for r in rows if r["deviceId"] == "a" and r["temperature"] == 20][0]
    assert (first["topic"], first["offset"], first["copies"]) == ("iot-sensors", 0, 2)


def test_latest_reading_ignores_late_older_message(spark, topic, scratch):
    rows = sensor_jobs.sensor_device_latest(spark, scratch, spec=spec_for(topic)).collect()
    a = [r for r in rows if r["deviceId"] == "a"][0]
    assert (a["temperature"], a["readings"]) == (30, 4)


def test_device_table_has_one_row_per_device_after_restart_and_replay(spark, scratch):
    folder, db = f"{scratch}/topic", "plinth_test_latest_" + os.path.basename(scratch).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{scratch}/db'")
    first, second, third = batches()
    write_topic_file(spark, folder, first)
    write_topic_file(spark, folder, second)
    run = lambda: sensor_jobs.sensor_device_latest(spark, scratch, spec=spec_for(folder), table=f"{db}.latest")
    assert {r["deviceId"]: r["readings"] for r in run().collect()} == {"a": 3, "b": 1}
    write_topic_file(spark, folder, third)
    for _ in range(2):   # the second run finds nothing new
        assert {r["deviceId"]: r["readings"] for r in run().collect()} == {"a": 4, "b": 1}
    assert spark.table(f"{db}.latest").count() == 2


def test_device_table_is_current_while_the_stream_runs(spark, topic, scratch, monkeypatch):
    db = "plinth_test_running_" + os.path.basename(scratch).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{scratch}/db'")
    seen, write = [], CatalogTableSink.write

    def write_and_look(sink, rows, batch_id):
        write(sink, rows, batch_id)
        write(sink, rows, batch_id)     # a replay
        seen.append({r["deviceId"]: r["readings"] for r in spark.table(f"{db}.latest").collect()})
    monkeypatch.setattr(CatalogTableSink, "write", write_and_look)
    sensor_jobs.sensor_device_latest(spark, scratch, spec=spec_for(topic), table=f"{db}.latest")
    assert [sum(counts.values()) for counts in seen] == sorted(sum(counts.values()) for counts in seen)
    assert len(seen) == 3 and seen[-1] == {"a": 4, "b": 1}


def test_windows_count_copies_once(spark, topic, scratch):
    rows = sensor_jobs.sensor_window_averages(spark, scratch, spec=spec_for(topic)).collect()
    first_window = [r for r in rows if r["deviceId"] == "a"
                    and r["window_start"] == dt.datetime(2026, 3, 1, 0, 0)][0]
    assert (first_window["readings"], first_window["avg_temperature"]) == (2, 15.0)


def test_restart_reads_only_new_messages(spark, scratch):
    folder = f"{scratch}/topic"
    first, second, third = batches()
    write_topic_file(spark, folder, first)
    spec = spec_for(folder)
    assert sensor_jobs.sensor_stream_flatten(spark, scratch, spec=spec).count() == 2
    write_topic_file(spark, folder, second)
    write_topic_file(spark, folder, third)
    out = sensor_jobs.sensor_stream_flatten(spark, scratch, spec=spec,
                                            trigger={"processingTime": "1 second"})
    keys = [(r["topic"], r["partition"], r["offset"]) for r in out.collect()]
    assert len(keys) == len(set(keys)) == 5
    assert sensor_jobs.sensor_hot_readings(spark, scratch, spec=spec).count() == 1
    assert sensor_jobs.sensor_hot_readings(spark, scratch, spec=spec).count() == 1


def test_replayed_batch_adds_no_rows(spark, scratch):
    log = BatchLog(f"{scratch}/log", sensor_jobs.BAD_PARTIAL)
    rows = spark.createDataFrame([("t", "no_data", 3)], sensor_jobs.BAD_PARTIAL)
    log.write(rows, 0)
    log.write(rows, 0)
    log.write(rows, 1)
    assert sensor_jobs.bad_combine(log.read(spark)).first()["messages"] == 6


def test_distinct_device_estimate_within_five_percent(spark, scratch):
    folder = f"{scratch}/many"
    rows = [(message(f"dev-{i % 3000}", 20, 1.0, 2.0, BASE + i), "iot-sensors", 0, i,
             BASE + 1000 + ((i // 3000) % 2) * 3_600_000) for i in range(9000)]
    write_topic_file(spark, folder, rows)
    got = sensor_jobs.sensor_distinct_devices_approx(spark, scratch, spec=spec_for(folder))
    for r in got.collect():
        assert abs(r["devices"] - 3000) <= 0.05 * 3000


def test_published_messages_parse_back_to_device_values(spark, scratch):
    devices = spark.createDataFrame(
        [(1, 30, -44.72, 1.0e-5, 1773028238846), (2, None, 0.5, -180.0, 1)],
        "device_id long, temp long, latitude double, longitude double, timestamp long")
    spec = TopicSpec(topics="iot-sensors", transport="files", path=f"{scratch}/pub")
    from plinth.sources.topic import publish, read_topic
    publish(device_messages(devices), spec)
    parsed = parse_sensor_messages(read_topic(spark, spec)).select(
        F.col("key").cast("string"), "reason", "deviceId", "temperature", "latitude",
        "longitude", "time").collect()
    by_key = {r["key"]: r for r in parsed}
    assert by_key["1"]["reason"] is None
    assert (by_key["1"]["deviceId"], by_key["1"]["temperature"], by_key["1"]["latitude"],
            by_key["1"]["longitude"], by_key["1"]["time"]) == ("1", 30, -44.72, 1.0e-5,
                                                                1773028238846)
    assert by_key["2"]["reason"] == "bad_field"


def test_stream_publish_writes_each_message_once(spark, scratch):
    from plinth.sources.topic import publish_stream, read_topic
    devices = spark.createDataFrame(
        [(i, 20 + i, 1.0, 2.0, BASE + i) for i in range(5)],
        "device_id long, temp long, latitude double, longitude double, timestamp long")
    devices.write.parquet(f"{scratch}/devices")
    stream = spark.readStream.schema(devices.schema).parquet(f"{scratch}/devices")
    spec = TopicSpec(topics="iot-sensors", transport="files", path=f"{scratch}/out")
    publish_stream(device_messages(stream), spec, f"{scratch}/ckpt")
    publish_stream(device_messages(stream), spec, f"{scratch}/ckpt")
    back = read_topic(spark, spec).select(F.col("key").cast("string")).collect()
    assert sorted(r[0] for r in back) == [str(i) for i in range(5)]


def test_times_outside_the_calendar_are_null(spark, scratch):
    # Microseconds instead of milliseconds give a year no Python date can hold.
    write_topic_file(spark, f"{scratch}/far", [(message("a", 20, 1.0, 2.0, BASE * 1000), "t", 0, 0, BASE)])
    spec = spec_for(f"{scratch}/far")
    for job, column in ((sensor_jobs.sensor_readings_dedup, "event_time"), (sensor_jobs.sensor_device_latest, "event_time"),
                        (sensor_jobs.sensor_stream_flatten, "time")):
        rows = job(spark, scratch, spec=spec).collect()
        assert [r[column] for r in rows] == [None], job.__name__
    for job in (sensor_jobs.sensor_window_averages, sensor_jobs.sensor_device_hourly_rollup):
        assert job(spark, scratch, spec=spec).count() == 0


def test_published_device_messages_decode_to_the_device_rows(spark, sf001):
    from collections import Counter as C

    from plinth.plans.topic_jobs import sensor_publish_readings
    from plinth.sources.tables import load_table
    out = sensor_publish_readings(spark, sf001)
    schema = ("data struct<deviceId string, temperature bigint, "
              "location struct<latitude double, longitude double>, time bigint>")
    decoded = out.select("key", F.from_json("value", schema).alias("m")).select(
        "key", "m.data.deviceId", "m.data.temperature", "m.data.location.latitude",
        "m.data.location.longitude", "m.data.time")
    devices = load_table(spark, sf001, "iot_devices").select(
        F.col("device_id").cast("string"), F.col("device_id").cast("string"), "temp",
        "latitude", "longitude", "timestamp")
    assert C(map(tuple, decoded.collect())) == C(map(tuple, devices.collect()))


def test_catalog_sink_reattaches_written_batches(spark, scratch):
    db = "plinth_test_sink_" + os.path.basename(scratch).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{scratch}/db'")
    sink = CatalogTableSink(f"{db}.readings", sensor_jobs.FLAT_SCHEMA, f"{scratch}/table")
    sink.ensure(spark)
    row = ("t", 0, 1, "d", 1.0, 2.0, 30, "2026-03-01 00:00:00Z")
    sink.write(spark.createDataFrame([row], sensor_jobs.FLAT_SCHEMA), 0)
    sink.write(spark.createDataFrame([row[:2] + (2,) + row[3:]], sensor_jobs.FLAT_SCHEMA), 1)
    sink.write(spark.createDataFrame([row[:2] + (2,) + row[3:]], sensor_jobs.FLAT_SCHEMA), 1)
    # A new application starts with an empty catalog; dropping an external table keeps
    # its files, and attaching again must find both batches.
    spark.sql(f"DROP TABLE {db}.readings")
    sink.ensure(spark)
    assert sorted(r["offset"] for r in sink.read(spark).collect()) == [1, 2]


def test_distinct_device_estimates_on_the_topic_are_within_five_percent(spark, sf001):
    from plinth.functions.dates import hour_bucket_utc
    from plinth.sources.tables import table_path
    got = {(r["topic"], r["hour"]): r["devices"] for r in
           sensor_jobs.sensor_distinct_devices_approx(spark, sf001).collect()}
    messages = spark.read.schema(TOPIC_SCHEMA).parquet(table_path(sf001, "sensor_messages"))
    exact = {(r["topic"], r["hour"]): r["n"] for r in
             parse_sensor_messages(messages).filter(F.col("reason").isNull())
             .groupBy("topic", hour_bucket_utc(F.col("timestamp")).alias("hour"))
             .agg(F.countDistinct("deviceId").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
