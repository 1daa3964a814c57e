"""Strict reading of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_document(text: Column) -> Column:
    """``[value, check]`` as a VARIANT; see ``whole_value``.  Parse once, keep it in a column.

    The parser ignores what follows the first complete value.  Put into an array before a hash of
    the text itself, anything but one complete value breaks the array or moves the hash.
    """
    check = F.xxhash64(text).cast("string")
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), check, F.lit('"]')))


def whole_value(document: Column, text: Column) -> Column:
    """The value of a ``json_document`` if its text holds one complete value and no more, else null."""
    alone = ((F.try_variant_get(document, "$[1]", "string") == F.xxhash64(text).cast("string"))
             & F.variant_get(document, "$[2]", "variant").isNull())
    return F.when(alone, F.variant_get(document, "$[0]", "variant"))
