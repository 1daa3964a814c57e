"""File formats in and out: delimited text, JSON, Parquet, ORC and Avro.

Readers take paths (files, folders or globs) and return lazy DataFrames.  Declared schemas
are preferred because inference costs an extra pass over the files; inference is offered
where a job explicitly asks for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Avro ships as an external module; its short name is registered only when the module's
# service file is on the class path, while the provider class itself is enough to load it.
AVRO_SHORT_NAME = "avro"
AVRO_PROVIDER_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"

_avro_format_cache: dict[int, str] = {}

# CSV readers see a quoted empty field ("") as the empty value and an unquoted empty field
# as null, but then turn any value equal to the null text -- which is also empty -- into
# null.  Reading the empty value as this marker and mapping it back keeps the two apart.
_EMPTY_MARKER = "\u0000empty field\u0000"


def _restore_empty_strings(df: DataFrame) -> DataFrame:
    return df.select([
        F.when(F.col(f"`{f.name}`") == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f"`{f.name}`"))
        .alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields])


def avro_format(spark: SparkSession) -> str:
    """The format name that reaches the Avro source in this session."""
    key = id(spark)
    if key not in _avro_format_cache:
        jvm = spark.sparkContext._jvm
        try:
            jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
                AVRO_SHORT_NAME, spark._jsparkSession.sessionState().conf())
            _avro_format_cache[key] = AVRO_SHORT_NAME
        except Exception:  # the short name is not registered; use the provider class
            _avro_format_cache[key] = AVRO_PROVIDER_CLASS
    return _avro_format_cache[key]


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line (column ``value``)."""
    return spark.read.text(path)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
                      multi_line: bool = False) -> DataFrame:
    """CSV with a header, column types inferred from the values (one extra pass).

    An unquoted empty field is null and a quoted one (``""``) the empty string.  Set
    ``multi_line`` if fields hold line breaks; each file is then read by one task.
    """
    return _restore_empty_strings(
        spark.read.option("header", header).option("inferSchema", True)
        .option("sep", sep).option("emptyValue", _EMPTY_MARKER).option("multiLine", multi_line)
        .csv(path))


def read_csv_strings(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
                     multi_line: bool = False) -> DataFrame:
    """CSV with a header and every column kept as text: no inference, no trimming.

    An unquoted empty field is null and a quoted one (``""``) the empty string.  Set
    ``multi_line`` if fields hold line breaks; each file is then read by one task.
    """
    return _restore_empty_strings(
        spark.read.option("header", header).option("inferSchema", False)
        .option("sep", sep).option("emptyValue", _EMPTY_MARKER).option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def read_delimited(spark: SparkSession, path: str, sep: str = "\t", header: bool = True,
                   schema: T.StructType | str | None = None,
                   multi_line: bool = False) -> DataFrame:
    """Delimited text with a header; rows may end in LF, CRLF or a bare CR.

    A declared ``schema`` keeps every value as written; without one the types are inferred.
    Set ``multi_line`` if fields hold line breaks; each file is then read by one task.
    """
    reader = (spark.read.option("header", header).option("sep", sep)
              .option("emptyValue", _EMPTY_MARKER).option("multiLine", multi_line)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return _restore_empty_strings(reader.csv(path))


def write_csv(df: DataFrame, path: str, sep: str = ",", line_sep: str | None = None) -> None:
    """Overwrite ``path`` with headed CSV; empty strings are written quoted, nulls as nothing."""
    writer = (df.write.mode("overwrite").option("header", True).option("sep", sep)
              .option("emptyValue", '""').option("quoteAll", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if line_sep is not None:
        writer = writer.option("lineSep", line_sep)
    writer.csv(path)


def read_json_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines under a declared schema (no inference pass)."""
    return spark.read.schema(schema).json(path)


def read_json_inferred(spark: SparkSession, path: str, expected: T.StructType | None = None) -> DataFrame:
    """JSON lines with the schema inferred from the records (one extra pass).

    A field without a value in any record has no type to infer.  Such fields are left out, or, where
    ``expected`` names them, come back as nulls of the type given there.
    """
    found = spark.read.options(prefersDecimal=False, dropFieldIfAllNull=True).json(path)
    absent = [f for f in expected or [] if f.name not in found.columns]
    return found.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in absent])


def read_json_multiline(spark: SparkSession, path: str,
                        schema: T.StructType | None = None) -> DataFrame:
    """JSON records spread over several lines; a file holds one record or an array of them."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_parquet(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Overwrite ``path`` with Parquet files."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def write_orc(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Overwrite ``path`` with ORC files."""
    df.write.mode("overwrite").option("compression", compression).orc(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.orc(path)


def write_avro(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with Avro files."""
    df.write.mode("overwrite").format(avro_format(df.sparkSession)).save(path)


def read_avro(spark: SparkSession, path_or_glob: str) -> DataFrame:
    """Avro files matched by a path or glob."""
    return spark.read.format(avro_format(spark)).load(path_or_glob)


def view_over_files(spark: SparkSession, view: str, fmt: str, path: str) -> DataFrame:
    """Register a temporary SQL view reading ``path`` directly and return ``SELECT *`` of it."""
    provider = avro_format(spark) if fmt == "avro" else fmt
    escaped = path.replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{view}` USING {provider} "
              f"OPTIONS (path '{escaped}')")
    return spark.table(view)
