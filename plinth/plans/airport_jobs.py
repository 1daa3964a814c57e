"""Reports and models over all flights: airport importance, punctuality, chance of delay."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.functions.numbers import strict_int
from plinth.operators.graph import mutual_groups
from plinth.plans.flight_jobs import FLIGHT_COLUMNS, ON_TIME_LIMIT, airports, raw_flights
from plinth.sources.files import write_parquet
from plinth.workspace import job_database, job_folder, shared_root

DAMPING = 0.85
LAST_LEARNING_DAY = 20
FOLDS = 5
_TRAITS = ("origin", "destination", "hour")
_PRIOR_FLIGHTS = 10


def node_importance(links: DataFrame, damping: float = DAMPING, tolerance: float = 1e-12) -> DataFrame:
    """(node, importance, sent, received) from weighted links (src, dst, flights).

    A node passes ``damping`` of its importance on along its links, by their weight; nodes
    without links out pass theirs to all alike, as is the rest.  That common share only scales the
    result, so it is left out of the steps and the sums are brought to 1 at the end.  Steps go on
    until the importance that still moves is below ``tolerance``; every eighth is checkpointed.
    """
    shared_root(links.sparkSession)
    ends = links.select(F.col("src").alias("node"), F.col("flights").alias("sent"), F.lit(0).alias("received")) \
        .unionAll(links.select("dst", F.lit(0), "flights"))
    nodes = ends.groupBy("node").agg(F.sum("sent").alias("sent"), F.sum("received").alias("received")).checkpoint()
    shares = links.join(nodes, F.col("src") == F.col("node")).select(
        "src", "dst", (F.col("flights") / F.col("sent")).alias("share"), F.lit(False).alias("own"))
    # A row from each node to itself carries its last rank along, so that a step reads ranks once.
    shares = shares.unionAll(nodes.select("node", "node", F.lit(0.0), F.lit(True))).checkpoint()
    base = (1 - damping) / max(nodes.count(), 1)
    ranks, moved, total = nodes.select("node", F.lit(base).alias("rank"), F.lit(0.0).alias("before")), 1.0, 1.0
    while moved > tolerance:
        for _ in range(8):
            passed = ranks.select(F.col("node").alias("src"), "rank").join(shares, "src").groupBy("dst").agg(
                F.sum(F.col("rank") * F.col("share")).alias("passed"), F.max(F.when(F.col("own"), F.col("rank"))).alias("before"))
            ranks = passed.select(F.col("dst").alias("node"), (F.lit(base) + damping * F.col("passed")).alias("rank"), "before")
        ranks = ranks.checkpoint()
        moved, total = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("before"))), F.sum("rank")).first()
        moved = moved or 0.0
    return ranks.join(nodes, "node").select("node", (F.col("rank") / F.lit(total)).alias("importance"), "sent", "received")


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports by their share of the traffic, where flights from important airports count for more."""
    links = raw_flights(spark, data_dir).groupBy(F.col("origin").alias("src"), F.col("destination").alias("dst")).agg(
        F.count("*").alias("flights"))
    return node_importance(links).select(
        F.col("node").alias("iata"), "importance", F.col("sent").alias("departures"), F.col("received").alias("arrivals"))


def airport_return_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of airports that can all reach each other, and whether one can leave or enter a group.

    An airport that can be flown to but not left again shows as a group one cannot leave.
    """
    routes = raw_flights(spark, data_dir).select(F.col("origin").alias("src"), F.col("destination").alias("dst")).distinct()
    shared_root(spark)      # where checkpoints go
    routes = routes.checkpoint()
    groups = mutual_groups(routes)
    named = groups.join(groups.groupBy("group").agg(F.min("node").alias("first"), F.count("*").alias("airports")), "group")
    between = (routes.join(groups.select(F.col("node").alias("src"), F.col("group").alias("from")), "src")
               .join(groups.select(F.col("node").alias("dst"), F.col("group").alias("to")), "dst").filter("from != to"))
    ways = between.select(F.inline(F.array(
        F.struct(F.col("from").alias("group"), F.lit(True).alias("leave"), F.lit(False).alias("enter")),
        F.struct(F.col("to").alias("group"), F.lit(False).alias("leave"), F.lit(True).alias("enter")))))
    ways = ways.groupBy("group").agg(F.max("leave").alias("leave"), F.max("enter").alias("enter"))
    return named.join(ways, "group", "left").select(
        F.col("node").alias("iata"), F.col("first").alias("group"), "airports",
        F.coalesce("leave", F.lit(False)).alias("can_leave"), F.coalesce("enter", F.lit(False)).alias("can_enter"))


def airport_punctuality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late flights per month and origin, the origin's rank that month and its change since the last.

    Repeated rows count once.  Flights with a delay and a month are saved as the table
    ``accepted_flights`` of this job's database, by month; all other rows go, raw, to the folder
    ``rejected`` of the job.  A rerun replaces both.
    """
    raw = raw_flights(spark, data_dir).select(*FLIGHT_COLUMNS)
    dated = F.col("date").rlike(r"\A(0[1-9]|1[0-2])[0-9]{6}\z")
    accepted = F.coalesce(dated & strict_int(F.col("delay")).isNotNull(), F.lit(False))
    write_parquet(raw.filter(~accepted), job_folder(spark, "airport_punctuality_report", data_dir) + "/rejected")
    table = f"{job_database(spark, 'airport_punctuality_report', data_dir)}.accepted_flights"
    (raw.filter(accepted).distinct()
     .select("date", strict_int(F.col("delay")).alias("delay"), "distance", "origin", "destination",
             F.substring("date", 1, 2).cast("int").alias("month"))
     .write.mode("overwrite").partitionBy("month").format("parquet").saveAsTable(table))
    figures = spark.table(table).groupBy("month", "origin").agg(
        F.count("*").alias("flights"), (F.count_if(F.col("delay") > ON_TIME_LIMIT) / F.count("*")).alias("late_share"),
        F.avg("delay").alias("avg_delay"))
    past = Window.partitionBy("origin").orderBy("month")
    change = F.when(F.lag("month").over(past) == F.col("month") - 1, F.col("late_share") - F.lag("late_share").over(past))
    position = F.rank().over(Window.partitionBy("month").orderBy(F.desc("late_share"))).cast("bigint")
    cities = airports(spark, data_dir).groupBy("iata").agg(F.array_sort(F.collect_set("city")).alias("cities"))
    return (figures.withColumn("position", position).withColumn("change", change)
            .join(cities, F.col("origin") == F.col("iata"), "left")
            .select("month", "origin", F.coalesce("cities", F.array().cast("array<string>")).alias("cities"),
                    "flights", "late_share", "avg_delay", "position", "change"))


def _log_odds(late: Column, known: Column, share: float) -> Column:
    """Log odds of lateness, drawn towards the overall ``share`` where few flights are known."""
    chance = (F.coalesce(late, F.lit(0)) + _PRIOR_FLIGHTS * share) / (F.coalesce(known, F.lit(0)) + _PRIOR_FLIGHTS)
    return F.log(chance / (1 - chance))


def flight_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each flight after the 20th of its month is to leave late, learnt from the days before.

    Each origin, destination and hour is described by how often its flights were late, and a
    logistic regression learns how much each of the three tells.  For that, the learning flights are
    dealt into folds and described from the other folds only, or chance would look like a pattern.
    """
    day = F.substring("date", 3, 2).cast("int")
    dated = (raw_flights(spark, data_dir).filter(F.col("date").rlike(r"\A[0-9]{8}\z"))
             .select("date", "origin", "destination", F.substring("date", 5, 2).alias("hour"), day.alias("day"),
                     strict_int(F.col("delay")).alias("delay")))
    fold = F.pmod(F.xxhash64("date", "origin", "destination", "delay"), F.lit(FOLDS))
    cells = (dated.filter((F.col("day") <= LAST_LEARNING_DAY) & F.col("delay").isNotNull())
             .groupBy(*_TRAITS, fold.alias("fold"))
             .agg(F.count("*").alias("known"), F.count_if(F.col("delay") > ON_TIME_LIMIT).alias("late"))).persist()
    known, late = cells.agg(F.sum("known"), F.sum("late")).first()
    share = ((late or 0) + 0.5) / ((known or 0) + 1)
    learning, asked = cells, dated.filter(F.col("day") > LAST_LEARNING_DAY).select("date", *_TRAITS)
    for trait in _TRAITS:
        by_fold = cells.groupBy(trait, "fold").agg(F.sum("known").alias("n"), F.sum("late").alias("l"))
        whole = by_fold.groupBy(trait).agg(F.sum("n").alias("all_n"), F.sum("l").alias("all_l"))
        others = by_fold.join(whole, trait).select(
            trait, "fold", _log_odds(F.col("all_l") - F.col("l"), F.col("all_n") - F.col("n"), share).alias(f"{trait}_odds"))
        learning = learning.join(others, [trait, "fold"])
        # Flights of an airport or hour not seen before get the overall share.
        asked = asked.join(whole, trait, "left").withColumn(
            f"{trait}_odds", _log_odds(F.col("all_l"), F.col("all_n"), share)).drop("all_n", "all_l")
    features = VectorAssembler(inputCols=[f"{t}_odds" for t in _TRAITS], outputCol="features")
    chance = F.lit(share)
    if late and late < known:
        outcomes = learning.select("*", F.explode(F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("late").cast("double").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (F.col("known") - F.col("late")).cast("double").alias("weight")))))
        rows = features.transform(outcomes.select("*", "col.label", "col.weight").filter("weight > 0"))
        model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(rows)
        asked, chance = model.transform(features.transform(asked)), vector_to_array("probability")[1]
    cells.unpersist()
    return asked.select("date", "origin", "destination",
                        F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), chance)).alias("late_probability"))


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their names).

AIRPORT_PUNCTUALITY_SQL = """WITH accepted AS (
  SELECT CAST(date[1:2] AS INTEGER) AS month, origin, try_cast(trim(delay, ' ') AS INTEGER) AS delay
  FROM (SELECT DISTINCT date, delay, distance, origin, destination FROM flight_delays)
  WHERE regexp_full_match(date, '(0[1-9]|1[0-2])[0-9]{6}') AND regexp_full_match(trim(delay, ' '), '[+-]?[0-9]+')
    AND try_cast(trim(delay, ' ') AS INTEGER) IS NOT NULL),
figures AS (
  SELECT month, origin, count(*) AS flights, count(*) FILTER (WHERE delay > 10) / count(*) AS late_share,
         avg(delay) AS avg_delay
  FROM accepted GROUP BY month, origin)
SELECT f.month, f.origin,
       coalesce((SELECT list_sort(list(DISTINCT city)) FROM airport_codes WHERE iata = f.origin AND city IS NOT NULL),
                []) AS cities,
       f.flights, f.late_share, f.avg_delay, rank() OVER (PARTITION BY f.month ORDER BY f.late_share DESC) AS position,
       f.late_share - p.late_share AS change
FROM figures f LEFT JOIN figures p ON p.origin = f.origin AND p.month = f.month - 1"""

RETURN_GROUPS_SQL = """WITH RECURSIVE routes AS (SELECT DISTINCT origin AS a, destination AS b FROM flight_delays),
nodes AS (SELECT a FROM routes UNION SELECT b FROM routes),
reach AS (SELECT a, a AS b FROM nodes UNION SELECT reach.a, routes.b FROM reach JOIN routes ON reach.b = routes.a),
mutual AS (SELECT x.a, x.b FROM reach x JOIN reach y ON x.a = y.b AND x.b = y.a),
groups AS (SELECT a, min(b) AS g, count(*) AS airports FROM mutual GROUP BY a),
ways AS (SELECT f.g AS g1, t.g AS g2 FROM routes JOIN groups f ON f.a = routes.a JOIN groups t ON t.a = routes.b
         WHERE f.g <> t.g)
SELECT a AS iata, g AS "group", airports, g IN (SELECT g1 FROM ways) AS can_leave, g IN (SELECT g2 FROM ways) AS can_enter
FROM groups"""
