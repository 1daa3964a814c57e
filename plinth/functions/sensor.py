"""Validation and flattening of sensor messages.

A message value is UTF-8 JSON of the form::

    {"data": {"deviceId": "<uuid>", "temperature": <integer>,
              "location": {"latitude": <number>, "longitude": <number>},
              "time": <epoch milliseconds>}}

The payload is parsed once into a VARIANT (``try_parse_json``), which keeps the JSON type
of every field; ``schema_of_variant`` then tells a quoted number from a number, an integer
from a decimal and a JSON null from a missing field.  Extra fields are ignored.  Everything
runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.functions.json_text import json_document, whole_value

# Reasons a message cannot become a reading, in the order they are tested.
NULL_VALUE = "null_value"
MALFORMED_JSON = "malformed_json"
NO_DATA = "no_data"
BAD_FIELD = "bad_field"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_REAL_TYPES = ("FLOAT", "DOUBLE")


def _type_at(doc: Column, path: str) -> Column:
    """JSON type name of the value at ``path``: null when absent, ``VOID`` for JSON null."""
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def _is_integer(type_name: Column) -> Column:
    return F.coalesce(type_name.isin(*_INTEGER_TYPES), F.lit(False))


def _is_number(type_name: Column) -> Column:
    return F.coalesce(type_name.isin(*_INTEGER_TYPES, *_REAL_TYPES)
                      | type_name.startswith("DECIMAL"), F.lit(False))


def _is_object(type_name: Column) -> Column:
    return F.coalesce(type_name.startswith("OBJECT"), F.lit(False))


def parse_sensor_messages(messages: DataFrame, need_location: bool = True) -> DataFrame:
    """Add the reading fields and a ``reason`` column to topic messages.

    ``reason`` is null for a valid message, else the first failing check:
    ``null_value``, ``malformed_json`` (not one complete JSON object), ``no_data`` (no
    object-valued ``data``) or ``bad_field`` (a reading field missing, null or mistyped).
    Reading fields are null unless the message is valid.  Position columns (``topic``,
    ``partition``, ``offset``, ``timestamp``) pass through.  Without ``need_location`` a message
    is valid whatever its location holds, and has null coordinates.

    The payload is parsed once into a column and its ``data`` object extracted once; every
    check and field then reads those columns (an expression used in several places would
    otherwise be evaluated once per use).
    """
    passthrough = [F.col(f"`{c}`") for c in messages.columns]
    text = F.col("value").cast("string")
    read = messages.select(*passthrough, text.alias("_text"), json_document(text).alias("_read"))
    parsed = read.select(*passthrough, whole_value(F.col("_read"), F.col("_text")).alias("_doc"))
    doc = F.col("_doc")
    with_data = parsed.select(*passthrough, "_doc",
                              F.variant_get(doc, "$.data", "variant").alias("_data"))
    data = F.col("_data")
    fields_ok = (
        F.coalesce(_type_at(data, "$.deviceId") == "STRING", F.lit(False))
        & _is_integer(_type_at(data, "$.temperature"))
        & _is_integer(_type_at(data, "$.time"))
    )
    if need_location:
        fields_ok &= (_is_object(_type_at(data, "$.location"))
                      & _is_number(_type_at(data, "$.location.latitude"))
                      & _is_number(_type_at(data, "$.location.longitude")))
    reason = (F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
              .when(~_is_object(F.schema_of_variant(doc)), F.lit(MALFORMED_JSON))
              .when(~_is_object(F.schema_of_variant(data)), F.lit(NO_DATA))
              .when(~fields_ok, F.lit(BAD_FIELD)))
    checked = with_data.select(*passthrough, "_data", reason.alias("reason"))
    valid = F.col("reason").isNull()

    def field(path: str, type_name: str) -> Column:
        return F.when(valid, F.variant_get(data, path, type_name))

    no_number = F.lit(None).cast("double")
    return checked.select(
        *passthrough,
        F.col("reason"),
        field("$.deviceId", "string").alias("deviceId"),
        field("$.temperature", "bigint").alias("temperature"),
        (field("$.location.latitude", "double") if need_location else no_number).alias("latitude"),
        (field("$.location.longitude", "double") if need_location else no_number).alias("longitude"),
        field("$.time", "bigint").alias("time"),
    )


def reading_columns() -> list[str]:
    """Columns that identify one reading; redelivered copies agree on all of them."""
    return ["deviceId", "time", "temperature", "latitude", "longitude"]


def sensor_message_json(device_id: Column, temperature: Column, latitude: Column,
                        longitude: Column, time_millis: Column) -> Column:
    """Encode a reading as sensor message JSON text (null fields are left out)."""
    return F.to_json(F.struct(F.struct(
        device_id.cast("string").alias("deviceId"),
        temperature.alias("temperature"),
        F.struct(latitude.alias("latitude"), longitude.alias("longitude")).alias("location"),
        time_millis.alias("time"),
    ).alias("data")))
