"""Linking tool calls of chats to their results, in an order that respects their dependencies.

A call names a tool and carries its arguments as JSON text.  An argument may refer to another
call's result as ``{"$result": "<call id>"}``; such a call comes after the one it refers to.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm.storage import stored

_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
          "integer": int, "number": (int, float)}
_NOTES = {"title", "description", "default", "examples", "format", "deprecated", "$schema", "$id", "$comment"}
_CHECKS = {"type", "enum", "const", "minimum", "maximum", "minLength", "maxLength", "pattern", "minItems", "maxItems",
           "items", "properties", "required", "additionalProperties", "anyOf", "oneOf", "allOf"}
KEY = ["conv_id", "call_id"]


def _unique_keys(pairs: list[tuple[str, object]]) -> dict:
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def canonical_json(value: object) -> str:
    """JSON with sorted keys, no spaces and plain characters; equal values give equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def is_reference(value: object) -> bool:
    """Whether a value stands for another call's result: ``{"$result": "<call id>"}``."""
    return isinstance(value, dict) and set(value) == {"$result"} and isinstance(value["$result"], str)


def references(value: object) -> list[str]:
    """Identifiers of the calls whose results a value uses."""
    if is_reference(value):
        return [value["$result"]]
    if isinstance(value, dict):
        value = list(value.values())
    return [r for item in value for r in references(item)] if isinstance(value, list) else []


def check_schema(schema: dict, at: str = "schema") -> None:
    """Raise ValueError if a schema has a part that ``schema_problem`` does not know."""
    if not isinstance(schema, dict):
        raise ValueError(f"{at}: not an object")
    if unknown := sorted(set(schema) - _CHECKS - _NOTES):
        raise ValueError(f"{at}: unknown keyword {unknown[0]}")
    if unknown := [k for k in _kinds(schema) if k not in _TYPES]:
        raise ValueError(f"{at}: unknown type {unknown[0]}")
    re.compile(schema.get("pattern", ""))
    inner = [(k, schema[k]) for k in ("items", "additionalProperties") if not isinstance(schema.get(k, True), bool)
             or k == "items" and k in schema]
    inner += list(schema.get("properties", {}).items())
    inner += [(k, part) for k in ("anyOf", "oneOf", "allOf") for part in schema.get(k, ())]
    for name, part in inner:
        check_schema(part, f"{at}.{name}")


def _kinds(schema: dict) -> list[str]:
    kinds = schema.get("type", [])
    return [kinds] if isinstance(kinds, str) else kinds


def schema_problem(value: object, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which a value breaks a JSON schema that ``check_schema`` accepts, or None.

    A reference to a result fits any schema, since its value is not known yet.
    """
    if is_reference(value):
        return None
    kinds = _kinds(schema)
    if kinds and not any(isinstance(value, _TYPES[k]) and isinstance(value, bool) == (k == "boolean") for k in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    allowed = schema.get("enum", [value]), [schema.get("const", value)]
    if any(not any(v == value and isinstance(v, bool) == isinstance(value, bool) for v in some) for some in allowed):
        return f"{at}: not an allowed value"
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{at}: out of range"
    for kind, least, most in ((str, "minLength", "maxLength"), (list, "minItems", "maxItems")):
        if isinstance(value, kind) and not schema.get(least, 0) <= len(value) <= schema.get(most, len(value)):
            return f"{at}: wrong length"
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        return f"{at}: does not match the pattern"
    for part in schema.get("allOf", ()):
        if problem := schema_problem(value, part, at):
            return problem
    for name in {"anyOf", "oneOf"} & set(schema):
        fitting = sum(schema_problem(value, part, at) is None for part in schema[name])
        # A reference inside may still decide between several that fit.
        if not fitting or name == "oneOf" and fitting > 1 and not references(value):
            return f"{at}: fits {fitting} of {name}"
    if isinstance(value, list) and "items" in schema:
        return next((p for i, v in enumerate(value) if (p := schema_problem(v, schema["items"], f"{at}[{i}]"))), None)
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name not in known and others is False:
                return f"{at}.{name}: unknown"
            if problem := schema_problem(value[name], known.get(name, others if isinstance(others, dict) else {}), f"{at}.{name}"):
                return problem
    return None


def _reader(schemas: dict[str, dict]) -> Callable:
    def read(tools: pa.Array, arguments: pa.Array) -> pa.Array:
        rows = []
        for tool, text in zip(tools.to_pylist(), arguments.to_pylist()):
            row = {"problem": None, "arguments": None, "needs": []}
            try:
                value = json.loads(text or "", object_pairs_hook=_unique_keys, parse_constant=_no_constant)
                row["arguments"], row["needs"] = canonical_json(value), sorted(set(references(value)))
                (row["arguments"] + "".join(row["needs"])).encode()
                row["problem"] = schema_problem(value, schemas[tool]) if tool in schemas else "unknown tool"
            except (ValueError, RecursionError):
                row = {"problem": "not JSON", "arguments": None, "needs": []}
            rows.append(row)
        return pa.array(rows, pa.struct([("problem", pa.string()), ("arguments", pa.string()),
                                         ("needs", pa.list_(pa.string()))]))
    return read


def dependency_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level) for calls with the ``needs`` they refer to.

    Level 0 needs no other call; every other call is one above the highest it needs.  Calls in or
    behind a cycle have no row.  One round per level, each only over calls that still wait.
    """
    named = calls.select(*KEY)
    waiting = stored(calls.select("conv_id", F.col("call_id").alias("waits"), F.explode("needs").alias("call_id"))
                     .join(named, KEY, "left_semi"), "waiting-calls")
    ready = named.join(waiting.select("conv_id", F.col("waits").alias("call_id")), KEY, "left_anti")
    levels = stored(ready.withColumn("level", F.lit(0)), "call-levels")
    found, level = levels, 0
    while not found.isEmpty() and not waiting.isEmpty():
        level += 1
        left = stored(waiting.join(found, KEY, "left_anti"), "waiting-calls")
        of = [df.select("conv_id", F.col("waits").alias("call_id")) for df in (waiting, left)]
        found = stored(of[0].distinct().join(of[1], KEY, "left_anti").withColumn("level", F.lit(level)),
                       "call-levels")
        levels, waiting = levels.unionAll(found), left
    return levels


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call, sorted by conversation, level and turn, with its result as one JSON text.

    ``calls``: conv_id, turn, call_id, tool, arguments.  ``results``: conv_id, turn, call_id,
    content.  ``schemas``: the JSON schema of each tool's arguments; one with
    an unknown keyword raises ValueError.  Other columns are ignored.

    Returns conv_id, turn, call_id, level, status, problem and json (id, tool, arguments, result).
    ``status`` is the first that holds of: no_call (a result whose call is missing), repeated_id
    (not the first call of this id in its conversation), invalid (see ``problem``), missing_call (refers
    to a call that is not there), cycle (needs its own result), no_result, linked.  Of several results
    the first counts; calls of one turn are ordered by tool and arguments.  A null id is never matched.
    Without calls and results there are no rows.  Nothing is gathered per conversation, so one of any length is fine.
    """
    for tool, schema in schemas.items():
        check_schema(schema, tool)
    parsed = stored(calls.select("conv_id", "turn", "call_id", "tool", F.arrow_udf(
        _reader(schemas), "problem string, arguments string, needs array<string>")("tool", "arguments").alias("read"))
        .select("conv_id", "turn", "call_id", "tool", "read.*")
        .withColumn("order", F.struct(
            "turn", "tool", "arguments", F.monotonically_increasing_id())), "parsed-calls")
    known = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    first = parsed.filter(known).groupBy(*KEY).agg(F.min_by(F.struct("order", "needs"), "order").alias("one"))
    levels = dependency_levels(stored(first.select(*KEY, "one.needs"), "called"))
    answers = results.filter(known).groupBy(*KEY).agg(
        F.min_by(F.struct("content"), F.struct("turn", "content")).alias("answer"), F.min("turn").alias("answered"))
    needed = parsed.select("order", "conv_id", F.explode("needs").alias("call_id"))
    broken = needed.join(first, KEY, "left_anti").select("order", F.lit(True).alias("broken")).distinct()
    heads = first.select(*KEY, F.col("one.order").alias("head")).join(levels, KEY, "left")
    linked = parsed.join(heads, KEY, "left").join(answers, KEY, "left").join(broken, "order", "left")
    status = (F.when(F.col("order") != F.col("head"), "repeated_id").when(F.col("problem").isNotNull(), "invalid")
              .when(F.col("broken"), "missing_call").when(known & F.col("level").isNull(), "cycle").when(F.col("answer").isNull(), "no_result")
              .otherwise("linked"))
    orphans = answers.join(first, KEY, "left_anti").select(
        "conv_id", F.col("answered").alias("turn"), "call_id", F.lit(None).cast("int").alias("level"),
        F.lit("no_call").alias("status"), F.lit(None).cast("string").alias("problem"),
        F.lit(None).cast("string").alias("tool"), F.lit(None).cast("string").alias("arguments"),
        F.col("answer.content").alias("content"))

    def serialised(ids: pa.Array, tools: pa.Array, arguments: pa.Array, contents: pa.Array) -> pa.Array:
        rows = zip(ids.to_pylist(), tools.to_pylist(), arguments.to_pylist(), contents.to_pylist())
        return pa.array([canonical_json({"id": i, "tool": t, "arguments": json.loads(a) if a else None, "result": c})
                         for i, t, a, c in rows], pa.string())

    return (linked.withColumn("status", status).select(
        "conv_id", "turn", "call_id", "level", "status", "problem", "tool", "arguments",
        F.when(F.col("status") != "repeated_id", F.col("answer.content")).alias("content")).unionByName(orphans)
        .withColumn("json", F.arrow_udf(serialised, "string")("call_id", "tool", "arguments", "content"))
        .select("conv_id", "turn", "call_id", "level", "status", "problem", "json")
        .orderBy("conv_id", F.col("level").asc_nulls_last(), "turn", "call_id"))
