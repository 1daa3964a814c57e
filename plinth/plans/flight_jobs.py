"""Departure delays: typed fields, route filters, delay bands, pivots, summaries, reachability.

The delay file keeps every field as text.  ``delay`` and ``distance`` are parsed strictly
(see ``plinth.functions.numbers.strict_int``); ``date`` stays text (``MMddHHmm``) because
its leading zeros matter.  Route and origin parameters default to the busiest route or
origin of the data, found with a one-row aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.flights import (calendar_day, delay_band, flight_status, hour_of, month_of,
                                      typed_flights)
from plinth.functions.numbers import round_half_away_ratio, strict_int
from plinth.operators.graph import hop_distances
from plinth.sources.tables import load_table
from plinth.workspace import fingerprint, job_folder

FLIGHT_COLUMNS = ["date", "delay", "distance", "origin", "destination"]
LONG_DISTANCE_MILES = 1000
ON_TIME_LIMIT = 10
# Months reported by the origin pivot, with the label that prefixes their columns.
PIVOT_MONTHS = ((1, "JAN"), (2, "FEB"))


def raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "flight_delays")


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with integer ``delay`` and ``distance``."""
    return typed_flights(raw_flights(spark, data_dir))


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "airport_codes")


def busiest_origin(flights_df: DataFrame) -> str | None:
    """The origin with most rows (ties: smallest code); one row reaches the driver."""
    row = (flights_df.groupBy("origin").count()
           .orderBy(F.desc("count"), F.asc("origin")).select("origin").first())
    return None if row is None else row[0]


def busiest_route(flights_df: DataFrame) -> tuple[str | None, str | None]:
    """The (origin, destination) pair with most rows (ties: smallest codes)."""
    row = (flights_df.groupBy("origin", "destination").count()
           .orderBy(F.desc("count"), F.asc("origin"), F.asc("destination")).first())
    return (None, None) if row is None else (row["origin"], row["destination"])


def _route(spark, data_dir, origin, destination):
    if origin is None or destination is None:
        o, d = busiest_route(raw_flights(spark, data_dir))
        origin = o if origin is None else origin
        destination = d if destination is None else destination
    return origin, destination


def long_distance_flights(spark: SparkSession, data_dir: str,
                          min_distance: int = LONG_DISTANCE_MILES,
                          view_name: str | None = None) -> DataFrame:
    """Flights longer than ``min_distance`` miles, longest first, through a SQL view.

    The view is named ``view_name``, by default ``departure_delays_<digest of data_dir>``.
    """
    view_name = view_name or f"departure_delays_{fingerprint(data_dir)}"
    flights(spark, data_dir).createOrReplaceTempView(view_name)
    return spark.sql(
        f"SELECT distance, origin, destination FROM `{view_name}` "
        "WHERE distance > :min_distance ORDER BY distance DESC",
        args={"min_distance": min_distance})


def route_late_flights(spark: SparkSession, data_dir: str, origin: str | None = None,
                       destination: str | None = None, threshold: int = 120) -> DataFrame:
    """Flights on one route delayed more than ``threshold`` minutes, worst first."""
    origin, destination = _route(spark, data_dir, origin, destination)
    rows = flights(spark, data_dir).filter(
        (F.col("origin") == origin) & (F.col("destination") == destination)
        & (F.col("delay") > threshold))
    return rows.select("date", "delay", "origin", "destination").orderBy(F.desc("delay"))


def flight_delay_bands(spark: SparkSession, data_dir: str, closed: bool = False) -> DataFrame:
    """Every flight with its delay band, by origin then delay descending (nulls last)."""
    typed = flights(spark, data_dir)
    return (typed.select("delay", "origin", "destination",
                         delay_band(F.col("delay"), closed).alias("Flight_Delays"))
            .orderBy(F.asc("origin"), F.desc_nulls_last("delay")))


def origin_delay_pivot(spark: SparkSession, data_dir: str, origin: str | None = None,
                       months: tuple[tuple[int, str], ...] = PIVOT_MONTHS) -> DataFrame:
    """Per destination of one origin: average and maximum delay in each listed month.

    A pivot over the listed month values (no discovery pass).  Averages are rounded half
    away from zero from the exact sum and count, and are null when they do not fit
    ``decimal(4,2)``.
    """
    raw = raw_flights(spark, data_dir)
    if origin is None:
        origin = busiest_origin(raw)
    rows = typed_flights(raw.filter(F.col("origin") == origin)).select(
        "destination", month_of(F.col("date")).alias("month"), "delay")
    pivoted = rows.groupBy("destination").pivot("month", [m for m, _ in months]).agg(
        F.sum("delay").alias("s"), F.count("delay").alias("n"), F.max("delay").alias("m"))
    columns = [F.col("destination")]
    for month, label in months:
        columns.append(round_half_away_ratio(F.col(f"`{month}_s`"), F.col(f"`{month}_n`"))
                       .alias(f"{label}_AvgDelay"))
        columns.append(F.col(f"`{month}_m`").alias(f"{label}_MaxDelay"))
    return pivoted.select(*columns).orderBy("destination")


def _route_subset(typed: DataFrame, origin: str, destination: str, date_prefix: str) -> DataFrame:
    return typed.filter((F.col("origin") == origin) & (F.col("destination") == destination)
                        & F.col("date").startswith(date_prefix) & (F.col("delay") > 0))


def flights_status_enriched(spark: SparkSession, data_dir: str, origin: str | None = None,
                            destination: str | None = None,
                            date_prefix: str = "01") -> DataFrame:
    """Delayed flights of one route and date prefix with origin city, state and status."""
    origin, destination = _route(spark, data_dir, origin, destination)
    subset = _route_subset(flights(spark, data_dir), origin, destination, date_prefix)
    codes = airports(spark, data_dir).select("iata", "city", "state")
    joined = subset.join(F.broadcast(codes), F.col("origin") == F.col("iata"))
    # Add the status, drop the delay it came from, and give the status its report name;
    # the optimizer folds the three steps into one projection.
    return (joined.withColumn("status", flight_status(F.col("delay"), ON_TIME_LIMIT))
            .drop("delay")
            .withColumnRenamed("status", "flight_status")
            .select("city", "state", "date", "distance", "destination", "flight_status"))


def flights_union_subset(spark: SparkSession, data_dir: str, origin: str | None = None,
                         destination: str | None = None, date_prefix: str = "01") -> DataFrame:
    """All flights followed by one route's delayed flights again (a bag union by position)."""
    origin, destination = _route(spark, data_dir, origin, destination)
    typed = flights(spark, data_dir)
    return typed.union(_route_subset(typed, origin, destination, date_prefix))


# Typed flights as they are written, with the raw texts of those set aside.
STAGED_FLIGHTS = ("date string, delay int, distance int, origin string, destination string, "
                  "raw_delay string, raw_distance string, quarantined string")


def flight_delays_typed(spark: SparkSession, data_dir: str,
                        output: str | None = None) -> DataFrame:
    """Integer delay and distance for every flight; rows with unparsable text quarantined.

    One pass writes the typed rows and, for quarantined rows, their raw texts into
    ``output`` partitioned by ``quarantined``; the typed rows are returned and
    ``quarantined_flights(spark, output)`` returns the quarantine, raw.
    """
    output = output or job_folder(spark, "flight_delays_typed", data_dir) + "/flights"
    raw = raw_flights(spark, data_dir)
    delay = strict_int(F.col("delay"))
    distance = strict_int(F.col("distance"))
    bad = ((F.col("delay").isNotNull() & delay.isNull())
           | (F.col("distance").isNotNull() & distance.isNull()))
    staged = raw.select(
        "date", delay.alias("delay"), distance.alias("distance"), "origin", "destination",
        F.when(bad, F.col("delay")).alias("raw_delay"),
        F.when(bad, F.col("distance")).alias("raw_distance"),
        bad.alias("quarantined"))
    staged.write.mode("overwrite").partitionBy("quarantined").parquet(output)
    return spark.read.schema(STAGED_FLIGHTS).parquet(output).select(*FLIGHT_COLUMNS)


def flight_delays_quarantine(spark: SparkSession, data_dir: str,
                             output: str | None = None) -> DataFrame:
    """Flight rows, raw, whose non-null delay or distance text is not a 32-bit integer.

    Runs the typing job (one pass writing typed rows and quarantine together) and returns
    its quarantine, so bad source rows can be traced back and corrected.  The default output is
    apart from that of ``flight_delays_typed``, so neither job replaces what the other returned.
    """
    output = output or job_folder(spark, "flight_delays_quarantine", data_dir) + "/flights"
    flight_delays_typed(spark, data_dir, output)
    return quarantined_flights(spark, output)


def quarantined_flights(spark: SparkSession, output: str) -> DataFrame:
    """The raw rows set aside by ``flight_delays_typed``."""
    # Partition values are text; the filter still prunes to one folder.
    return (spark.read.schema(STAGED_FLIGHTS).parquet(output).filter(F.col("quarantined") == "true")
            .select("date", F.col("raw_delay").alias("delay"),
                    F.col("raw_distance").alias("distance"), "origin", "destination"))


def flights_limit_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` flight rows, unchanged."""
    return raw_flights(spark, data_dir).limit(n)


def longest_flights_top_k(spark: SparkSession, data_dir: str, k: int = 5,
                          min_distance: int = LONG_DISTANCE_MILES) -> DataFrame:
    """The ``k`` longest flights over ``min_distance`` miles (a bounded top-k, no full sort).

    Ties on distance are broken by route so the choice is repeatable.
    """
    typed = flights(spark, data_dir).filter(F.col("distance") > min_distance)
    return (typed.select("distance", "origin", "destination")
            .orderBy(F.desc("distance"), F.asc("origin"), F.asc("destination")).limit(k))


def flight_route_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and their mean delay per route and day of the year, for spotting seasonal patterns.

    Flights whose date names no calendar day are counted under a null day.
    """
    month, day = calendar_day(F.col("date"))
    return (flights(spark, data_dir).select("origin", "destination", month.alias("month"), day.alias("day"), "delay")
            .groupBy("origin", "destination", "month", "day")
            .agg(F.count("*").alias("flights"), F.avg("delay").alias("avg_delay")))


def flights_airports_broadcast_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with their origin airport's city, state and country.

    The airport list is a fixed lookup table of a few hundred rows and is broadcast, so the
    flights are never shuffled and a hub airport holding many flights costs nothing extra.
    """
    codes = airports(spark, data_dir).select("iata", "city", "state", "country")
    fl = raw_flights(spark, data_dir)
    joined = fl.join(F.broadcast(codes), F.col("origin") == F.col("iata"))
    return joined.select(*FLIGHT_COLUMNS, "city", "state", "country")


def delay_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per origin and on-time status."""
    typed = flights(spark, data_dir)
    return (typed.groupBy("origin",
                          flight_status(F.col("delay"), ON_TIME_LIMIT).alias("status"))
            .agg(F.count("*").alias("flights")))


def flights_by_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and mean delay per scheduled departure hour."""
    typed = flights(spark, data_dir)
    return typed.groupBy(hour_of(F.col("date")).alias("hour")).agg(
        F.count("*").alias("flights"), F.avg("delay").alias("avg_delay"))


def monthly_delay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per month and delay band."""
    typed = flights(spark, data_dir)
    return typed.groupBy(month_of(F.col("date")).alias("month"),
                         delay_band(F.col("delay")).alias("band")).agg(
        F.count("*").alias("flights"))


def _origin_figures(typed: DataFrame) -> DataFrame:
    return typed.groupBy("origin").agg(
        F.count("*").alias("flights"),
        F.count_if((F.col("delay") > ON_TIME_LIMIT) | F.col("delay").isNull()).alias("delayed"),
        F.avg("delay").alias("avg_delay"))


def airport_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport row with flights: flights, delayed flights and mean delay.

    Flights are reduced to one row per origin before the join, so the join input is as
    small as the number of airports however many flights there are.
    """
    figures = _origin_figures(flights(spark, data_dir))
    codes = airports(spark, data_dir).select("iata", "city", "state")
    return codes.join(figures, codes["iata"] == figures["origin"]).select(
        "iata", "city", "state", "flights", "delayed", "avg_delay")


def route_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: flights, known delays, mean and max delay, delayed share, max distance."""
    typed = flights(spark, data_dir)
    stats = typed.groupBy("origin", "destination").agg(
        F.count("*").alias("flights"),
        F.count("delay").alias("known_delays"),
        F.avg("delay").alias("avg_delay"),
        F.max("delay").alias("max_delay"),
        F.count_if(F.col("delay") > ON_TIME_LIMIT).alias("_late"),
        F.max("distance").alias("max_distance"))
    return stats.select(
        "origin", "destination", "flights", "known_delays", "avg_delay", "max_delay",
        F.when(F.col("known_delays") > 0, F.col("_late") / F.col("known_delays"))
        .alias("delayed_share"),
        "max_distance")


def origin_delay_quantiles_approx(spark: SparkSession, data_dir: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile delay per origin (mergeable sketches).

    ``accuracy`` bounds the rank error to ``n / accuracy``.
    """
    typed = flights(spark, data_dir)
    q = typed.groupBy("origin").agg(
        F.count("delay").alias("known"),
        F.percentile_approx("delay", [0.5, 0.9], accuracy).alias("q"))
    return q.filter(F.col("known") > 0).select(
        "origin", "known", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def route_hops_from_hub(spark: SparkSession, data_dir: str,
                        start: str | None = None) -> DataFrame:
    """Fewest legs from ``start`` (default: the busiest origin) to every reachable airport."""
    raw = raw_flights(spark, data_dir)
    if start is None:
        start = busiest_origin(raw)
    routes = raw.select(F.col("origin").alias("src"), F.col("destination").alias("dst"))
    start_df = spark.createDataFrame([(start,)], "node string")
    hops = hop_distances(routes, start_df)
    return hops.select(F.col("node").alias("iata"), F.col("hops").cast("int"))


def flight_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flight rows occurring more than once, with their number of copies."""
    counts = raw_flights(spark, data_dir).groupBy(*FLIGHT_COLUMNS).agg(
        F.count("*").alias("copies"))
    return counts.filter(F.col("copies") > 1)


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their names).  Tests
# compare the jobs above with these statements; parameters are the jobs' defaults.

_TYPED_FLIGHTS = r"""typed AS (
  SELECT date, origin, destination,
         CASE WHEN regexp_matches(trim(delay), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(delay) AS INTEGER) END AS delay,
         CASE WHEN regexp_matches(trim(distance), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(distance) AS INTEGER) END AS distance
  FROM flight_delays)"""
_BUSIEST_ROUTE = """busiest AS (
  SELECT origin AS o, destination AS d FROM flight_delays
  GROUP BY origin, destination ORDER BY count(*) DESC, origin, destination LIMIT 1)"""
_BUSIEST_ORIGIN = """hub AS (
  SELECT origin AS o FROM flight_delays GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1)"""
_BAND = """CASE WHEN delay > 360 THEN 'Very Long Delays'
            WHEN delay > 120 AND delay < 360 THEN 'Long Delays'
            WHEN delay > 60 AND delay < 120 THEN 'Short Delays'
            WHEN delay > 0 AND delay < 60 THEN 'Tolerable Delays'
            WHEN delay = 0 THEN 'No Delays' ELSE 'Early' END"""
_MONTH = """CASE WHEN regexp_matches(substr(date, 1, 2), '^[0-9]{2}$')
            THEN CAST(substr(date, 1, 2) AS INTEGER) END"""
_ROUTE_SUBSET = """subset AS (
  SELECT typed.* FROM typed JOIN busiest ON origin = o AND destination = d
  WHERE starts_with(date, '01') AND delay > 0)"""

LONG_DISTANCE_FLIGHTS_SQL = f"""WITH {_TYPED_FLIGHTS}
SELECT distance, origin, destination FROM typed WHERE distance > 1000"""

ROUTE_LATE_FLIGHTS_SQL = f"""WITH {_TYPED_FLIGHTS}, {_BUSIEST_ROUTE}
SELECT date, delay, origin, destination FROM typed JOIN busiest ON origin = o AND destination = d
WHERE delay > 120"""

FLIGHT_DELAY_BANDS_SQL = f"""WITH {_TYPED_FLIGHTS}
SELECT delay, origin, destination, {_BAND} AS Flight_Delays FROM typed"""

ORIGIN_DELAY_PIVOT_SQL = f"""WITH {_TYPED_FLIGHTS}, {_BUSIEST_ORIGIN},
rows_ AS (SELECT destination, {_MONTH} AS month, delay FROM typed JOIN hub ON origin = o),
agg AS (
  SELECT destination,
         sum(delay) FILTER (WHERE month = 1) AS s1, count(delay) FILTER (WHERE month = 1) AS n1,
         max(delay) FILTER (WHERE month = 1) AS m1,
         sum(delay) FILTER (WHERE month = 2) AS s2, count(delay) FILTER (WHERE month = 2) AS n2,
         max(delay) FILTER (WHERE month = 2) AS m2
  FROM rows_ GROUP BY destination),
rounded AS (
  SELECT destination, m1, m2,
         CASE WHEN n1 > 0 THEN sign(s1) * ((200 * abs(s1) + n1) // (2 * n1)) END AS r1,
         CASE WHEN n2 > 0 THEN sign(s2) * ((200 * abs(s2) + n2) // (2 * n2)) END AS r2
  FROM agg)
SELECT destination,
       CASE WHEN abs(r1) < 10000 THEN CAST(CAST(r1 AS DECIMAL(6, 0)) * 0.01 AS DECIMAL(4, 2)) END
         AS JAN_AvgDelay,
       m1 AS JAN_MaxDelay,
       CASE WHEN abs(r2) < 10000 THEN CAST(CAST(r2 AS DECIMAL(6, 0)) * 0.01 AS DECIMAL(4, 2)) END
         AS FEB_AvgDelay,
       m2 AS FEB_MaxDelay
FROM rounded"""

FLIGHTS_STATUS_ENRICHED_SQL = f"""WITH {_TYPED_FLIGHTS}, {_BUSIEST_ROUTE}, {_ROUTE_SUBSET}
SELECT a.city, a.state, s.date, s.distance, s.destination,
       CASE WHEN s.delay <= 10 THEN 'On-time' ELSE 'Delayed' END AS flight_status
FROM subset s JOIN airport_codes a ON a.iata = s.origin"""

FLIGHTS_UNION_SUBSET_SQL = f"""WITH {_TYPED_FLIGHTS}, {_BUSIEST_ROUTE}, {_ROUTE_SUBSET}
SELECT date, delay, distance, origin, destination FROM typed
UNION ALL
SELECT date, delay, distance, origin, destination FROM subset"""

FLIGHT_DELAYS_TYPED_SQL = f"""WITH {_TYPED_FLIGHTS}
SELECT date, delay, distance, origin, destination FROM typed"""

FLIGHT_DELAYS_QUARANTINE_SQL = r"""SELECT date, delay, distance, origin, destination
FROM flight_delays
WHERE (delay IS NOT NULL AND (NOT regexp_matches(trim(delay), '^[+-]?[0-9]+$')
                              OR TRY_CAST(trim(delay) AS INTEGER) IS NULL))
   OR (distance IS NOT NULL AND (NOT regexp_matches(trim(distance), '^[+-]?[0-9]+$')
                                 OR TRY_CAST(trim(distance) AS INTEGER) IS NULL))"""

LONGEST_FLIGHTS_TOP_K_SQL = f"""WITH {_TYPED_FLIGHTS}
SELECT distance, origin, destination FROM typed WHERE distance > 1000
ORDER BY distance DESC, origin, destination LIMIT 5"""

FLIGHTS_WITH_ORIGIN_AIRPORT_SQL = """SELECT f.date, f.delay, f.distance, f.origin, f.destination,
       a.city, a.state, a.country
FROM flight_delays f JOIN airport_codes a ON f.origin = a.iata"""

DELAY_STATUS_COUNTS_SQL = f"""WITH {_TYPED_FLIGHTS}
SELECT origin, CASE WHEN delay <= 10 THEN 'On-time' ELSE 'Delayed' END AS status,
       count(*) AS flights
FROM typed GROUP BY ALL"""

FLIGHTS_BY_DEPARTURE_HOUR_SQL = f"""WITH {_TYPED_FLIGHTS}
SELECT CASE WHEN regexp_matches(date, '^[0-9]{{8}}$')
             AND TRY_CAST(substr(date, 5, 2) AS INTEGER) <= 23
            THEN TRY_CAST(substr(date, 5, 2) AS INTEGER) END AS hour,
       count(*) AS flights, avg(delay) AS avg_delay
FROM typed GROUP BY ALL"""

MONTHLY_DELAY_BANDS_SQL = f"""WITH {_TYPED_FLIGHTS}
SELECT {_MONTH} AS month, {_BAND} AS band, count(*) AS flights FROM typed GROUP BY ALL"""

AIRPORT_DELAY_SUMMARY_SQL = f"""WITH {_TYPED_FLIGHTS},
fig AS (SELECT origin, count(*) AS flights,
               count(*) FILTER (WHERE delay > 10 OR delay IS NULL) AS delayed,
               avg(delay) AS avg_delay
        FROM typed GROUP BY origin)
SELECT a.iata, a.city, a.state, fig.flights, fig.delayed, fig.avg_delay
FROM airport_codes a JOIN fig ON a.iata = fig.origin"""

ROUTE_DELAY_STATS_SQL = f"""WITH {_TYPED_FLIGHTS}
SELECT origin, destination, count(*) AS flights, count(delay) AS known_delays,
       avg(delay) AS avg_delay, max(delay) AS max_delay,
       CASE WHEN count(delay) > 0
            THEN count(*) FILTER (WHERE delay > 10) / count(delay) END AS delayed_share,
       max(distance) AS max_distance
FROM typed GROUP BY origin, destination"""

ROUTE_HOPS_FROM_HUB_SQL = f"""WITH RECURSIVE {_BUSIEST_ORIGIN},
routes AS (SELECT DISTINCT origin AS src, destination AS dst FROM flight_delays),
walk(node, hops) AS (
  SELECT o, 0 FROM hub
  UNION
  SELECT r.dst, w.hops + 1 FROM walk w JOIN routes r ON r.src = w.node WHERE w.hops < 64)
SELECT node AS iata, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY node"""

FLIGHT_DUPLICATE_ROWS_SQL = """SELECT date, delay, distance, origin, destination, count(*) AS copies
FROM flight_delays GROUP BY ALL HAVING count(*) > 1"""

FLIGHT_ROUTE_DAILY_PROFILE_SQL = """WITH parts AS (
  SELECT origin, destination, trim(delay, ' ') AS delay,
         CASE WHEN regexp_full_match(date, '[0-9]{8}')
              THEN try_cast('2024-' || date[1:2] || '-' || date[3:4] AS DATE) END AS d
  FROM flight_delays)
SELECT origin, destination, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       count(*) AS flights,
       avg(CASE WHEN regexp_full_match(delay, '[+-]?[0-9]+') THEN try_cast(delay AS INTEGER) END) AS avg_delay
FROM parts GROUP BY ALL"""
