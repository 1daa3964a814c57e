"""Jobs over the event stream table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.functions.json_text import json_document, whole_value
from plinth.operators.json_columns import inferred_json_schema
from plinth.sources.tables import load_table

PAUSE_SECONDS = 1800
SLICE_SECONDS = 3600    # a user's events are looked at in slices of this length

_LOG = logging.getLogger(__name__)


def event_props_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with the integer field ``k`` of its JSON properties.

    Nobody declares the properties, so their fields and types are found over all rows first and
    logged.  ``k`` keeps every digit of a 64-bit integer; it is null where the text is not one
    complete JSON object, lacks the field or has another type there.  Values stay in a VARIANT, so
    an odd row changes no other row's type.
    """
    events = load_table(spark, data_dir, "events").select("event_id", "props")
    _LOG.info("event properties: %s", inferred_json_schema(events, "props"))
    read = events.withColumn("document", json_document(F.col("props")))
    read = read.withColumn("value", whole_value(F.col("document"), F.col("props")))
    field = F.when(F.schema_of_variant("value").startswith("OBJECT"), F.variant_get("value", "$.k", "variant"))
    typed = read.withColumn("field", field)
    whole = F.schema_of_variant("field").isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    return typed.select("event_id", F.when(whole, F.try_variant_get("field", "$", "bigint")).alias("k"))


def _micros(ts: Column) -> Column:
    """Microseconds since 1970 on the clock that a timestamp without a zone shows."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)


def event_sessions(spark: SparkSession, data_dir: str, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Visits of each user: events of which neighbours are at most ``pause_seconds`` apart.

    Events within one slot of that length always belong together, so they are first reduced to one
    row per user and slot, wherever they are read.  Only these rows are put in order, which keeps a
    user with very many events as cheap as any other.
    """
    pause = pause_seconds * 1_000_000
    events = load_table(spark, data_dir, "events").filter("user_id is not null and ts is not null")
    slots = events.groupBy("user_id", F.floor(_micros(F.col("ts")) / F.lit(pause)).alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("events"),
        F.collect_set("event_type").alias("types"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    waited = _micros(F.col("first")) - _micros(F.lag("last").over(in_order))
    sessions = (slots.withColumn("new", F.when(waited <= pause, 0).otherwise(1))
                .withColumn("session", F.sum("new").over(in_order)))
    return sessions.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("events").alias("events"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("types")))).alias("event_types")).drop("session")


def _last_two_types(events: DataFrame, keys: list[str]) -> DataFrame:
    """``events`` with ``other``: the last event before each one, within ``keys``, of another type.

    Neighbours of one type share what came before the first of them.
    """
    in_order = Window.partitionBy(*keys).orderBy("event")
    before = F.lag("event").over(in_order)
    changed = F.when(before["type"] != F.col("event.type"), before)
    return events.withColumn("changed", changed).withColumn(
        "other", F.last("changed", ignorenulls=True).over(in_order)).drop("changed")


def event_previous_other_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with the same user's last earlier event of another type.

    Whatever an event's type, its answer is either the last earlier event or the last one before that
    of yet another type.  These two are found within slices of an hour, and then over the last two of
    every slice, so that no task has to hold all events of a busy user.  Events without a user, time or
    type have no answer and are none.
    """
    events = load_table(spark, data_dir, "events").select("event_id", "user_id", "ts", "event_type")
    known = F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isNotNull()
    at = _micros(F.col("ts"))
    placed = events.filter(known).select(
        "*", at.alias("at"), F.floor(at / F.lit(SLICE_SECONDS * 1_000_000)).alias("slice"),
        F.struct("ts", F.col("event_id").alias("id"), F.col("event_type").alias("type")).alias("event"))
    both = F.struct("event", "other")
    earlier = lambda keys, by: Window.partitionBy(*keys).orderBy(by).rangeBetween(Window.unboundedPreceding, -1)
    own = _last_two_types(placed, ["user_id", "slice"]).withColumn(
        "near", F.max(both).over(earlier(["user_id", "slice"], "at")))
    ends = own.groupBy("user_id", "slice").agg(F.max(both).alias("ends"))
    few = ends.select("user_id", "slice", F.explode(F.array("ends.event", "ends.other")).alias("event"))
    carried = (_last_two_types(few.filter("event is not null"), ["user_id"])
               .withColumn("far", F.max(both).over(earlier(["user_id"], "slice")))
               .groupBy("user_id", "slice").agg(F.first("far").alias("far")))
    answer = F.coalesce(*(F.when(F.col(f"{pair}.event.type") != F.col("event_type"), F.col(f"{pair}.event"))
                          .otherwise(F.col(f"{pair}.other")) for pair in ("near", "far")))
    found = own.join(carried, ["user_id", "slice"]).select(
        "event_id", "user_id", "ts", "event_type", answer.alias("previous"))
    nothing = F.lit(None).cast(found.schema["previous"].dataType)
    return found.unionByName(events.filter(~known).withColumn("previous", nothing)).select(
        "event_id", "user_id", "ts", "event_type", F.col("previous.id").alias("previous_id"),
        F.col("previous.ts").alias("previous_ts"), F.col("previous.type").alias("previous_type"))


EVENT_SESSIONS_SQL = """WITH steps AS (
  SELECT user_id, ts, event_type,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM steps)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       coalesce(list_sort(list(DISTINCT event_type) FILTER (event_type IS NOT NULL)), []) AS event_types
FROM numbered GROUP BY user_id, session"""

PREVIOUS_OTHER_TYPE_SQL = """WITH numbered AS (SELECT *, row_number() OVER () AS n FROM events)
SELECT e.event_id, e.user_id, e.ts, e.event_type,
       p.event_id AS previous_id, p.ts AS previous_ts, p.event_type AS previous_type
FROM numbered e LEFT JOIN numbered p
  ON p.user_id = e.user_id AND p.ts < e.ts AND p.event_type <> e.event_type
QUALIFY row_number() OVER (PARTITION BY e.n ORDER BY p.ts DESC NULLS LAST, p.event_id DESC, p.event_type DESC) = 1"""
