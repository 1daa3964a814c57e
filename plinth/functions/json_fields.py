"""The fields of JSON messages, at every depth, with their types."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle

# Shipped to Python workers by value, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELD_COUNTS = "path string, json_type string, messages bigint, first bigint, last bigint"
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null",
          int: "integer", Decimal: "decimal"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def message_fields(value: bytes | None) -> set[tuple[str, str]]:
    """(path, type) of every field of one message; none unless it is one complete JSON object.

    >>> sorted(message_fields(b'{"a": {"b": 1.0}}'))
    [('a', 'object'), ('a.b', 'decimal')]
    """
    try:
        # Only the kind of a number matters, so its digits are not read.
        document = json.loads((value or b"").decode("utf-8"), parse_int=lambda _: 0,
                              parse_float=lambda _: Decimal(0), parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return set()
    found, open_objects = set(), [("", document)] if isinstance(document, dict) else []
    while open_objects:
        prefix, fields = open_objects.pop()
        for name, content in fields.items():
            found.add((prefix + name, _TYPES[type(content)]))
            if isinstance(content, dict):
                open_objects.append((f"{prefix}{name}.", content))
    return found


def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch of (value, seen): messages with each field and type, and when first and last seen."""
    for batch in batches:
        counts: dict[tuple[str, str], list[int]] = {}
        for value, seen in zip(batch.column("value"), batch.column("seen").to_pylist()):
            for field in message_fields(value.as_py()):
                count = counts.setdefault(field, [0, seen, seen])
                count[0], count[1], count[2] = count[0] + 1, min(count[1], seen), max(count[2], seen)
        # A lone surrogate in a name has no UTF-8 form.
        names = [path.encode("utf-8", "replace").decode("utf-8") for path, _ in counts]
        yield pa.RecordBatch.from_pydict({
            "path": pa.array(names, pa.string()),
            "json_type": pa.array([kind for _, kind in counts], pa.string()),
            **{column: pa.array([count[i] for count in counts.values()], pa.int64())
               for i, column in enumerate(("messages", "first", "last"))}})
