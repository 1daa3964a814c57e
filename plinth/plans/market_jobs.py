"""Jobs over orders, their lines, customers and suppliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.sources.tables import load_table
from plinth.workspace import job_folder

LAYOUT_FILES = 64
MONEY = "decimal(38,15)"    # sums do not depend on the order of the rows


def revenue_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue by region, nation and market segment, with all subtotals.

    Orders are added up per customer before the joins and per place and segment before the subtotals,
    so each order is read and moved once.  An order whose customer, nation or region is unknown stays,
    under null.
    """
    spent = load_table(spark, data_dir, "orders").groupBy("o_custkey").agg(
        F.count("*").alias("orders"), F.sum(F.col("o_totalprice").cast(MONEY)).alias("revenue"))
    customers = load_table(spark, data_dir, "customer").select("c_custkey", "c_nationkey", "c_mktsegment")
    nations = load_table(spark, data_dir, "nation").join(
        load_table(spark, data_dir, "region"), F.col("n_regionkey") == F.col("r_regionkey"), "left")
    placed = (spent.join(customers, F.col("o_custkey") == F.col("c_custkey"), "left")
              .join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left"))
    cells = placed.groupBy(F.col("r_name").alias("region"), F.col("n_name").alias("nation"),
                           F.col("c_mktsegment").alias("segment")).agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    region, nation, segment = F.col("region"), F.col("nation"), F.col("segment")
    report = cells.groupingSets(
        [[], [region], [region, nation], [segment], [region, segment], [region, nation, segment]],
        region, nation, segment).agg(
        F.when(F.grouping("nation") == 0, "nation").when(F.grouping("region") == 0, "region")
        .otherwise("all").alias("area"), (F.grouping("segment") == 0).alias("by_segment"),
        F.sum("orders").alias("orders"), F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"))
    return report.select("area", "by_segment", "region", "nation", "segment", "orders", "revenue")


def supplier_peak_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each supplier, the most order lines that waited for shipment at once, and when.

    Waiting lines are counted by an upward step when ordered and a downward one when shipped.  Steps
    are added up per supplier and moment before they are put in order, so a supplier has at most one
    row per moment, however many lines.
    """
    lines = load_table(spark, data_dir, "lineitem").select("l_orderkey", "l_suppkey", "l_shipdate")
    orders = load_table(spark, data_dir, "orders").select("o_orderkey", "o_orderdate")
    waiting = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).filter(
        "l_suppkey is not null and o_orderdate < l_shipdate")
    steps = waiting.select("l_suppkey", F.inline(F.array(
        F.struct(F.col("o_orderdate").alias("moment"), F.lit(1).alias("step"), F.lit(1).alias("line")),
        F.struct(F.col("l_shipdate").alias("moment"), F.lit(-1).alias("step"), F.lit(0).alias("line")))))
    moments = steps.groupBy("l_suppkey", "moment").agg(F.sum("step").alias("step"), F.sum("line").alias("lines"))
    in_order = Window.partitionBy("l_suppkey").orderBy("moment")
    every = Window.partitionBy("l_suppkey")
    # Only changes are kept, so the one after a peak always ends it.
    backlog = (moments.withColumn("lines", F.sum("lines").over(every)).filter("step != 0")
               .withColumn("peak", F.sum("step").over(in_order)).withColumn("next", F.lead("moment").over(in_order)))
    # Most waiting first, then the earliest moment.
    best = F.min_by(F.struct("lines", "peak", "moment", "next"), F.struct(-F.col("peak"), F.col("moment")))
    return backlog.groupBy("l_suppkey").agg(best.alias("best")).select(
        "l_suppkey", "best.lines", "best.peak", F.col("best.moment").alias("peak_start"),
        F.col("best.next").alias("peak_end"))


def save_in_grid(rows: DataFrame, path: str, first: str, second: str, files: int = LAYOUT_FILES) -> None:
    """Replace the files at ``path`` by ``rows``, so that each file has a narrow range of two columns.

    The rows are cut into bands of about equal size by ``first`` and each band by ``second``; every
    piece becomes one file, ``files`` at most.  Rows with a null are spread over the bands or pieces.
    """
    side = int(files ** 0.5)
    cuts = [i / side for i in range(1, side)]
    row_hash = F.xxhash64(*(F.col(f"`{c}`") for c in rows.columns))

    def part(value: str, edges: str, salt: int) -> Column:
        number = F.size(F.filter(edges, lambda edge: edge < F.col(value)))
        spread = F.pmod(F.shiftright(row_hash, salt), F.lit(side))
        return F.when(F.col(value).isNull(), spread).otherwise(number).cast("int")

    first_cuts = rows.agg(F.percentile_approx(first, cuts, 10_000).alias("first_cuts"))
    banded = rows.crossJoin(F.broadcast(first_cuts)).withColumn("band", part(first, "first_cuts", 8))
    second_cuts = banded.groupBy("band").agg(F.percentile_approx(second, cuts, 10_000).alias("second_cuts"))
    placed = banded.join(F.broadcast(second_cuts), "band").withColumn("piece", part(second, "second_cuts", 24))
    (placed.repartitionById(side * side, F.col("band") * side + F.col("piece"))
     .select(*rows.columns).write.mode("overwrite").parquet(path))


def orders_two_way_layout(spark: SparkSession, data_dir: str, files: int = LAYOUT_FILES,
                          path: str | None = None) -> DataFrame:
    """Save all orders so that a filter on the date or on the customer reads few files; list the files.

    They are saved at ``path``, by default in this job's folder; a rerun replaces them.
    """
    path = path or job_folder(spark, "orders_two_way_layout", data_dir, files) + "/orders"
    orders = load_table(spark, data_dir, "orders")
    save_in_grid(orders, path, "o_orderdate", "o_custkey", files)
    saved = spark.read.schema(orders.schema).parquet(path)
    return saved.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count("*").alias("rows"), F.min("o_orderdate").alias("min_date"), F.max("o_orderdate").alias("max_date"),
        F.min("o_custkey").alias("min_customer"), F.max("o_custkey").alias("max_customer"))


REVENUE_BY_MARKET_SQL = """WITH placed AS (
  SELECT r_name AS region, n_name AS nation, c_mktsegment AS segment, CAST(o_totalprice AS DECIMAL(18, 2)) AS price
  FROM orders LEFT JOIN customer ON c_custkey = o_custkey LEFT JOIN nation ON n_nationkey = c_nationkey
  LEFT JOIN region ON r_regionkey = n_regionkey)
SELECT CASE WHEN grouping(nation) = 0 THEN 'nation' WHEN grouping(region) = 0 THEN 'region' ELSE 'all' END AS area,
       grouping(segment) = 0 AS by_segment, region, nation, segment, count(*) AS orders,
       CAST(coalesce(sum(price), 0) AS DOUBLE) AS revenue
FROM placed GROUP BY GROUPING SETS ((), (region), (region, nation), (segment), (region, segment),
                                    (region, nation, segment))"""

SUPPLIER_PEAK_BACKLOG_SQL = """WITH waiting AS (
  SELECT l_suppkey, o_orderdate AS began, l_shipdate AS ended FROM lineitem JOIN orders ON l_orderkey = o_orderkey
  WHERE l_suppkey IS NOT NULL AND o_orderdate < l_shipdate),
moments AS (SELECT l_suppkey, began AS moment FROM waiting UNION SELECT l_suppkey, ended FROM waiting),
counted AS (
  SELECT m.l_suppkey, m.moment, count(w.began) AS backlog FROM moments m LEFT JOIN waiting w
    ON w.l_suppkey = m.l_suppkey AND w.began <= m.moment AND m.moment < w.ended GROUP BY ALL),
peaks AS (SELECT l_suppkey, max(backlog) AS peak, arg_max(moment, (backlog, -epoch_us(moment))) AS peak_start
          FROM counted GROUP BY l_suppkey)
SELECT l_suppkey, (SELECT count(*) FROM waiting w WHERE w.l_suppkey = p.l_suppkey) AS lines, peak, peak_start,
       (SELECT min(moment) FROM counted c WHERE c.l_suppkey = p.l_suppkey AND moment > peak_start AND backlog < peak)
         AS peak_end
FROM peaks p"""
