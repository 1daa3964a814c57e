"""Binding a DataFrame to a declared record type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lossless widenings: source type -> declared types it may be bound to.
_WIDENINGS: dict[type, tuple[type, ...]] = {
    T.ByteType: (T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType),
    T.ShortType: (T.IntegerType, T.LongType, T.FloatType, T.DoubleType),
    T.IntegerType: (T.LongType, T.DoubleType),
    T.FloatType: (T.DoubleType,),
    T.DateType: (T.TimestampType,),
}


class SchemaMismatch(ValueError):
    """The input cannot be bound to the declared record type."""


def _widens(source: T.DataType, target: T.DataType) -> bool:
    if source == target:
        return True
    if isinstance(source, T.NullType):
        return True
    if isinstance(source, T.DecimalType) and isinstance(target, T.DecimalType):
        return (target.scale >= source.scale
                and target.precision - target.scale >= source.precision - source.scale)
    return isinstance(target, _WIDENINGS.get(type(source), ()))


def check_conforms(schema: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` naming the first declared column that is missing or narrowed."""
    present = {f.name: f.dataType for f in schema.fields}
    for field in declared.fields:
        if field.name not in present:
            raise SchemaMismatch(f"column '{field.name}' is missing from the input")
        if not _widens(present[field.name], field.dataType):
            raise SchemaMismatch(
                f"column '{field.name}' has type {present[field.name].simpleString()}, "
                f"which cannot be widened to {field.dataType.simpleString()} without loss")


def conform(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Exactly the declared columns, in declared order, matched by name and widened.

    The check looks only at the schema, so a mismatch fails before any row is read.
    """
    check_conforms(df.schema, declared)
    return df.select([
        (F.col(f.name) if df.schema[f.name].dataType == f.dataType
         else F.col(f.name).cast(f.dataType)).alias(f.name)
        for f in declared.fields
    ])
