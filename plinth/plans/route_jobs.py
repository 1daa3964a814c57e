"""Yearly route summaries: storage round trips, totals and keyed merges."""

from __future__ import annotations

import fnmatch
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.operators.merge import merge_into_table
from plinth.sources.files import read_avro, read_delimited, read_orc, view_over_files, write_avro, write_orc, \
    write_parquet
from plinth.sources.tables import load_table
from plinth.workspace import fingerprint, job_database, job_folder

_LOG = logging.getLogger(__name__)

ROUTE_COLUMNS = ["year", "dest_country_name", "origin_country_name", "count"]
ROUTE_KEYS = ["year", "dest_country_name", "origin_country_name"]


def routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "route_summaries").select(*ROUTE_COLUMNS)


def busiest_destination(route_df: DataFrame) -> str | None:
    """Destination country on most rows (ties: smallest name); one row reaches the driver."""
    row = (route_df.groupBy("dest_country_name").count()
           .orderBy(F.desc("count"), F.asc("dest_country_name")).first())
    return None if row is None else row[0]


def export_destination(route_df: DataFrame, country: str, table: str, folder: str,
                       view: str) -> DataFrame:
    """Save all rows as ``table``, the rows for ``country`` as Parquet in ``folder``, and
    return a SQL view over the written files.

    The table is replaced and the folder overwritten, so reruns do not double anything.
    The table is qualified by its database and the view is a session view, so neither
    name shadows the other.
    """
    spark = route_df.sparkSession
    route_df.write.mode("overwrite").format("parquet").saveAsTable(table)
    write_parquet(route_df.filter(F.col("dest_country_name") == country), folder)
    return view_over_files(spark, view, "parquet", folder)


def route_summary_export(spark: SparkSession, data_dir: str, country: str | None = None,
                         table: str | None = None, folder: str | None = None,
                         view: str | None = None) -> DataFrame:
    """Store all route rows as a table and one destination's rows as Parquet; read back."""
    view = view or f"route_summary_export_{fingerprint(data_dir)}"
    route_df = routes(spark, data_dir)
    if country is None:
        country = busiest_destination(route_df)
    if table is None:
        table = f"{job_database(spark, 'route_summary_export', data_dir)}.route_summaries_all"
    if folder is None:
        folder = job_folder(spark, "route_summary_export", data_dir, country) + "/parquet"
    return export_destination(route_df, country, table, folder, view)


def copy_avro(spark: SparkSession, input_glob: str, output_folder: str,
              view: str | None = None) -> DataFrame:
    """Copy the Avro files matched by ``input_glob`` into ``output_folder`` (overwritten).

    The output must lie outside the input glob, so a rerun reads the same input; the copy
    is returned through a SQL view over the written Avro files.
    """
    probe = output_folder.rstrip("/") + "/part-00000.avro"
    if fnmatch.fnmatch(probe, input_glob) or fnmatch.fnmatch(output_folder, input_glob):
        raise ValueError("the Avro output folder lies inside the input glob")
    write_avro(read_avro(spark, input_glob), output_folder)
    view = view or f"route_summary_avro_{fingerprint(output_folder)}"
    return view_over_files(spark, view, "avro", output_folder)


def route_summary_orc_copy(spark: SparkSession, data_dir: str,
                           folder: str | None = None) -> DataFrame:
    """Write the route summaries as ORC (overwriting) and read them back."""
    folder = folder or job_folder(spark, "route_summary_orc_copy", data_dir) + "/orc"
    write_orc(routes(spark, data_dir), folder)
    return read_orc(spark, folder)


def country_route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and destination: total inbound flights and number of origin countries."""
    totals = routes(spark, data_dir).groupBy("year", "dest_country_name").agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total"),
        F.count_distinct("origin_country_name").alias("origins"))
    return totals.orderBy(F.asc("year"), F.desc("total"))


def merged_route_rows(route_df: DataFrame) -> DataFrame:
    """One row per (year, destination, origin): summed count and number of source rows."""
    return route_df.groupBy(*ROUTE_KEYS).agg(
        F.sum("count").alias("count"), F.count("*").alias("sources"))


def route_summaries_merged(spark: SparkSession, data_dir: str, table: str | None = None,
                           location: str | None = None) -> DataFrame:
    """Upsert the merged route rows into a table keyed by year and country pair.

    The target is an external table partitioned by ``year`` over ``location`` (by default
    a stable folder of this job); a rerun replaces each key's row with the same values, so
    the table is unchanged.
    """
    if table is None:
        table = f"{job_database(spark, 'route_summaries_merged', data_dir)}.route_summaries"
    if location is None:
        location = job_folder(spark, "route_summaries_merged", data_dir) + "/target"
    merged = merge_into_table(spark, merged_route_rows(routes(spark, data_dir)), table,
                              ROUTE_KEYS, "year", location)
    return merged.select(*ROUTE_KEYS, "count", "sources")


def route_pair_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and pair of different countries: flights each way and their difference.

    A pair is unordered: ``country_a`` is the smaller name in code-point order.  Each way
    sums the non-null counts of its rows (0 when none); ``net`` is a-to-b minus b-to-a.
    Routes from a country to itself are left out.
    """
    rows = routes(spark, data_dir).filter(
        F.col("origin_country_name") != F.col("dest_country_name"))
    a_to_b = F.col("origin_country_name") < F.col("dest_country_name")
    paired = rows.select(
        "year",
        F.least("origin_country_name", "dest_country_name").alias("country_a"),
        F.greatest("origin_country_name", "dest_country_name").alias("country_b"),
        F.when(a_to_b, F.col("count")).alias("_ab"),
        F.when(~a_to_b, F.col("count")).alias("_ba"))
    totals = paired.groupBy("year", "country_a", "country_b").agg(
        F.coalesce(F.sum("_ab"), F.lit(0)).cast("bigint").alias("a_to_b"),
        F.coalesce(F.sum("_ba"), F.lit(0)).cast("bigint").alias("b_to_a"))
    return totals.withColumn("net", F.col("a_to_b") - F.col("b_to_a"))


SUMMARY_FILE_SCHEMA = "DEST_COUNTRY_NAME string, ORIGIN_COUNTRY_NAME string, count bigint"


def summary_files(spark: SparkSession, folder: str, multi_line: bool = False) -> DataFrame:
    """Distinct rows of the files ``<year>-summary.csv`` and ``.json`` with their copies in each format.

    The files hold no year; it is taken from their names.
    """
    year = F.regexp_extract(F.input_file_name(), r"([0-9]{4})-summary\.(csv|json)", 1).cast("int")
    names = [F.col("DEST_COUNTRY_NAME").alias("dest_country_name"),
             F.col("ORIGIN_COUNTRY_NAME").alias("origin_country_name"), "count"]
    in_csv = read_delimited(spark, f"{folder}/*-summary.csv", ",", schema=SUMMARY_FILE_SCHEMA, multi_line=multi_line)
    in_json = spark.read.schema(SUMMARY_FILE_SCHEMA).json(f"{folder}/*-summary.json")
    both = (in_csv.select(year.alias("year"), *names, F.lit(1).alias("csv"), F.lit(0).alias("json"))
            .unionAll(in_json.select(year, *names, F.lit(0), F.lit(1))))
    return both.groupBy(*ROUTE_COLUMNS).agg(F.sum("csv").alias("csv_rows"), F.sum("json").alias("json_rows"))


def traffic_trend(spark: SparkSession, folder: str, report: str, multi_line: bool = False) -> DataFrame:
    """Traffic per route and year, and its change since the year before, from yearly summary files.

    Each year comes as a CSV and a JSON file with the same rows, which count once.  Rows that the
    two do not share are written to the folder ``report``, with their copies in each, and their
    number is logged; the greater number of copies then counts.
    """
    rows = summary_files(spark, folder, multi_line)
    write_parquet(rows.filter("csv_rows != json_rows"), report)
    _LOG.info("rows that the two formats do not share: %d", spark.read.schema(rows.schema).parquet(report).count())
    totals = rows.groupBy(*ROUTE_KEYS).agg(
        F.sum(F.col("count") * F.greatest("csv_rows", "json_rows")).alias("total"))
    past = Window.partitionBy("dest_country_name", "origin_country_name").orderBy("year")
    previous = F.when(F.lag("year").over(past) == F.col("year") - 1, F.lag("total").over(past))
    return totals.withColumn("previous", previous).withColumn("change", F.col("total") - F.col("previous"))


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their names).

ROUTE_SUMMARY_ROWS_SQL = """SELECT year, dest_country_name, origin_country_name, "count"
FROM route_summaries"""

BUSIEST_DESTINATION_ROWS_SQL = """WITH top AS (
  SELECT dest_country_name AS c FROM route_summaries
  GROUP BY dest_country_name ORDER BY count(*) DESC, dest_country_name LIMIT 1)
SELECT year, dest_country_name, origin_country_name, "count"
FROM route_summaries JOIN top ON dest_country_name = c"""

COUNTRY_ROUTE_TOTALS_SQL = """SELECT year, dest_country_name,
       CAST(coalesce(sum("count"), 0) AS BIGINT) AS total,
       count(DISTINCT origin_country_name) AS origins
FROM route_summaries GROUP BY year, dest_country_name"""

ROUTE_SUMMARIES_MERGED_SQL = """SELECT year, dest_country_name, origin_country_name,
       CAST(sum("count") AS BIGINT) AS "count", count(*) AS sources
FROM route_summaries GROUP BY year, dest_country_name, origin_country_name"""

ROUTE_PAIR_BALANCE_SQL = """WITH paired AS (
  SELECT year, least(origin_country_name, dest_country_name) AS country_a,
         greatest(origin_country_name, dest_country_name) AS country_b,
         CASE WHEN origin_country_name < dest_country_name THEN "count" END AS ab,
         CASE WHEN origin_country_name > dest_country_name THEN "count" END AS ba
  FROM route_summaries WHERE origin_country_name <> dest_country_name)
SELECT year, country_a, country_b, CAST(coalesce(sum(ab), 0) AS BIGINT) AS a_to_b,
       CAST(coalesce(sum(ba), 0) AS BIGINT) AS b_to_a,
       CAST(coalesce(sum(ab), 0) - coalesce(sum(ba), 0) AS BIGINT) AS net
FROM paired GROUP BY year, country_a, country_b"""
