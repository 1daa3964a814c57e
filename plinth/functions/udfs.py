"""User functions callable from DataFrames and SQL."""

from __future__ import annotations

import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The functions here are shipped to Python workers by value, so executors can run them
# without this package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def cube_wrapping_arrow(x: pa.Array) -> pa.Array:
    """Cube of 64-bit integers with two's-complement wrap-around; null stays null.

    Arrow's unchecked ``multiply`` wraps on overflow, giving the product modulo 2^64; the
    whole Arrow batch is processed at once, with no per-row Python.
    """
    return pc.multiply(pc.multiply(x, x), x)


def cube_wrapping(col: Column | str) -> Column:
    """Column form of the wrapping cube (an Arrow-batched user function)."""
    return F.arrow_udf(cube_wrapping_arrow, "bigint")(col)


def register_cube(spark: SparkSession, name: str = "cubed") -> str:
    """Register the wrapping cube under ``name`` for SQL and return the name."""
    spark.udf.register(name, F.arrow_udf(cube_wrapping_arrow, "bigint"))
    return name
