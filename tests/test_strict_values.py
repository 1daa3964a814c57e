"""Values that are almost right: line ends in numbers, huge times, tiny amounts, other topics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plinth.functions.dates import epoch_millis_to_timestamp, format_epoch_millis_utc, published_year
from plinth.functions.flights import hour_of, month_of
from plinth.functions.numbers import strict_int
from plinth.functions.text import count_tokens_containing
from plinth.plans import flight_jobs
from plinth.plans.event_jobs import event_props_parsed
from plinth.plans.shop_jobs import exact_money_sum
from plinth.sources.files import read_csv_strings
from plinth.sources.tables import TOPIC_SCHEMA
from plinth.sources.topic import TopicSpec, read_topic


def value(spark, text, expression):
    return spark.createDataFrame([(text,)], "t string").select(expression(F.col("t"))).first()[0]


@pytest.mark.parametrize("text, expression", [
    ("5\n", strict_int), ("01011230\n", hour_of), ("2020-01-01\n", published_year),
    ("1/2/2020\n", published_year), ("1\n", month_of)])
def test_text_ending_in_a_line_feed_is_no_value(spark, text, expression):
    assert value(spark, text, expression) is None


def test_times_beyond_any_timestamp_are_null(spark):
    times = spark.createDataFrame([(1772323200000000000,), (-2**63,), (0,)], "ms long")
    rows = times.select(epoch_millis_to_timestamp(F.col("ms")).isNull(), format_epoch_millis_utc(F.col("ms"))).collect()
    assert [tuple(r) for r in rows] == [(True, None), (True, None), (False, "1970-01-01 00:00:00Z")]


@pytest.mark.parametrize("amounts, total", [([0.004, 0.004], 0.008), ([0.1] * 10, 1.0), ([1.0, None], 1.0), ([None], None)])
def test_amounts_are_added_unrounded(spark, amounts, total):
    rows = spark.createDataFrame([(a,) for a in amounts], "amount double")
    assert rows.agg(exact_money_sum("amount")).first()[0] == total


def test_not_a_number_stays_in_a_sum(spark):
    rows = spark.createDataFrame([(float("nan"),), (1.0,)], "amount double")
    assert rows.agg(F.isnan(exact_money_sum("amount"))).first()[0]


def test_one_very_long_token_is_searched_quickly(spark):
    assert value(spark, "a" * 1_000_000 + " xbx b", lambda t: count_tokens_containing(t, "b")) == 2


def test_every_topic_is_read_unless_some_are_named(spark, scratch):
    rows = [(None, b"{}", topic, 0, 1, dt.datetime(2026, 3, 1), 0) for topic in ("iot-sensors", "plant-7")]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{scratch}/topic")
    assert read_topic(spark, TopicSpec.for_parquet(spark, f"{scratch}/topic")).count() == 2
    assert read_topic(spark, TopicSpec.for_parquet(spark, f"{scratch}/topic", topics="plant-7")).count() == 1


def test_typed_flights_outlive_the_quarantine_job(spark, sf0001, scratch):
    typed = flight_jobs.flight_delays_typed(spark, sf0001)
    bad = flight_jobs.flight_delays_quarantine(spark, sf0001)
    assert typed.count() == flight_jobs.raw_flights(spark, sf0001).count() and bad.count() > 0
    flight_jobs.raw_flights(spark, sf0001).limit(0).write.parquet(f"{scratch}/flight_delays.parquet")
    assert flight_jobs.flight_delays_typed(spark, scratch).count() == 0


def test_nul_text_in_csv_is_kept(spark, scratch):
    with open(f"{scratch}/t.csv", "w") as file:
        file.write('a,b\n\0,""\n')
    assert tuple(read_csv_strings(spark, f"{scratch}/t.csv").first()) == ("\0", "")


def test_event_properties_keep_exact_integers(spark, scratch):
    props = [('{"k": 9007199254740993, "z": null}', 9007199254740993), ('{"K": 1}', None), ('{"k": 1} {}', None),
             ('{"k": 1.5}', None), ('{"k": [1]}', None), ('{"k": true}', None), ("[1]", None), ("{", None), (None, None),
             ('{"k": null}', None), ('{"k": 99999999999999999999}', None), (' {"k": -5}\n', -5)]
    table = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(props)], "event_id long, props string")
    table.write.parquet(f"{scratch}/events.parquet")
    found = dict(map(tuple, event_props_parsed(spark, scratch).collect()))
    assert [found[i] for i in range(len(props))] == [k for _, k in props]
