"""Physical plans and the laws of jobs whose output is not fixed by a statement."""

import os
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from plinth.plans import flight_jobs, layout_jobs, shop_jobs, tally_jobs
from plinth.sources.tables import table_path


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_projection_reach_the_parquet_scan(spark, sf001):
    text = plan(tally_jobs.color_counts_for_state(spark, sf001))
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,CA)]" in text
    assert "ReadSchema: struct<state:string,color:string,count:int>" in text


def test_bucketed_join_has_no_exchange_before_the_join(spark, sf001):
    df = shop_jobs.users_orders_bucketed_join(spark, sf001)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in text
    # Only the short list of heavy users and their rows are broadcast; nothing is shuffled.
    assert text.count("Exchange") == text.count("BroadcastExchange") + text.count("ReusedExchange")
    assert text.count("ReusedExchange") == text.count("ReusedExchange [_hot")


def test_heavy_user_of_a_bucketed_table_is_joined_by_several_tasks(spark, sf001, scratch):
    from plinth.operators.joins import bucketed_join, save_bucketed
    spark.sql(f"CREATE DATABASE IF NOT EXISTS plinth_test_heavy LOCATION '{scratch}/db'")
    orders, users = shop_jobs.orders(spark, sf001), shop_jobs.users(spark, sf001)
    save_bucketed(orders, "plinth_test_heavy.orders", "users_id", 4, rows_per_writer=500)
    save_bucketed(users, "plinth_test_heavy.users", "uid", 4)
    heavy = orders.groupBy("users_id").count().orderBy(F.desc("count")).first()
    joined = bucketed_join(spark, "plinth_test_heavy.orders", "plinth_test_heavy.users", "users_id", "uid", 200)
    own = joined.filter(F.col("users_id") == heavy["users_id"])
    assert own.count() == heavy["count"]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")   # the test table is tiny
    try:
        assert own.select(F.spark_partition_id().alias("task")).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    plain = orders.join(users, F.col("users_id") == F.col("uid"))
    assert joined.exceptAll(plain).isEmpty() and joined.count() == plain.count()


def test_sort_merge_join_salts_instead_of_broadcasting_a_table(spark, sf001):
    # At this size no key needs more than one salt; the plan still carries the salt column.
    df = shop_jobs.users_orders_sort_merge_join(spark, sf001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in text
    physical = plan(df)
    assert "SortMergeJoin" in physical


def test_salted_join_spreads_the_heaviest_user(spark, sf001):
    from plinth.operators.joins import salted_join
    from plinth.sources.tables import load_table
    o = load_table(spark, sf001, "shop_orders")
    u = load_table(spark, sf001, "shop_users")
    heavy = o.groupBy("users_id").count().orderBy(F.desc("count")).first()
    joined = salted_join(o, u, "users_id", "uid", rows_per_salt=100)
    rows = joined.select("users_id", F.spark_partition_id().alias("p"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = rows.filter(F.col("users_id") == heavy["users_id"]).select("p").distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert spread > 1


def test_airport_list_is_broadcast_and_flights_are_not_shuffled(spark, sf001):
    df = flight_jobs.flights_airports_broadcast_join(spark, sf001)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_top_k_is_not_a_full_sort(spark, sf001):
    text = plan(flight_jobs.longest_flights_top_k(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_flights_limit_rows_returns_input_rows(spark, sf001):
    rows = flight_jobs.flights_limit_rows(spark, sf001, n=25).collect()
    source = Counter(tuple(r) for r in flight_jobs.raw_flights(spark, sf001).collect())
    got = Counter(tuple(r) for r in rows)
    assert len(rows) == 25 and all(source[k] >= n for k, n in got.items())


def test_flight_quarantine_holds_raw_unparsable_rows(spark, odd, scratch):
    out = f"{scratch}/typed"
    typed = flight_jobs.flight_delays_typed(spark, odd, output=out)
    assert typed.count() == flight_jobs.raw_flights(spark, odd).count()
    bad = flight_jobs.quarantined_flights(spark, out)
    con = duckdb.connect()
    expected = con.sql(f"""
        SELECT date, delay, distance, origin, destination
        FROM read_parquet('{table_path(odd, "flight_delays")}')
        WHERE (delay IS NOT NULL AND NOT regexp_matches(trim(delay), '^[+-]?[0-9]+$'))
           OR (distance IS NOT NULL AND NOT regexp_matches(trim(distance), '^[+-]?[0-9]+$'))
           OR (regexp_matches(trim(delay), '^[+-]?[0-9]+$')
               AND TRY_CAST(trim(delay) AS INTEGER) IS NULL)""").fetchall()
    assert Counter(tuple(r) for r in bad.collect()) == Counter(expected)
    assert len(expected) > 0


def test_quantiles_lie_within_the_rank_bound(spark, sf001):
    got = {r["origin"]: r for r in flight_jobs.origin_delay_quantiles_approx(spark, sf001)
           .collect()}
    delays = {}
    for r in flight_jobs.flights(spark, sf001).filter(F.col("delay").isNotNull()).collect():
        delays.setdefault(r["origin"], []).append(r["delay"])
    assert set(got) == set(delays)
    for origin, values in delays.items():
        values.sort()
        n = len(values)
        assert got[origin]["known"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(values) if v == got[origin][col]]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (origin, col)


def test_generated_orders_refer_to_exactly_one_user(spark, sf0001):
    orders = shop_jobs.generate_users_orders(spark, sf0001)
    users, again = shop_jobs.generate_users_and_orders(spark, 199, 42, partitions=3)
    n = 200
    assert orders.count() == n and orders.select("transaction_id").distinct().count() == n
    matched = orders.join(users, orders["users_id"] == users["uid"])
    assert matched.count() == n
    assert users.select("uid").distinct().count() == n
    assert Counter(map(tuple, orders.collect())) == Counter(map(tuple, again.collect()))
    assert orders.filter((F.col("amount") != 2 * F.col("quantity"))
                         | (F.col("quantity") != F.col("transaction_id"))).count() == 0


def test_range_repartition_laws(spark, sf001):
    rows = layout_jobs.range_repartition(spark, sf001, partitions=4).collect()
    n = spark.read.parquet(table_path(sf001, "lineitem")).count()
    assert sorted(r["partition_id"] for r in rows) == [0, 1, 2, 3]
    assert sum(r["rows"] for r in rows) == n
    assert all(abs(r["rows"] - n / 4) <= 0.01 * n / 4 for r in rows)


def scratch_database(spark, scratch):
    name = "plinth_test_" + os.path.basename(scratch).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{scratch}/db'")
    return name


def test_route_summaries_merge_rerun_is_unchanged(spark, sf001, scratch):
    from plinth.plans.route_jobs import route_summaries_merged
    db = scratch_database(spark, scratch)
    kwargs = dict(table=f"{db}.routes_merge", location=f"{scratch}/target")
    first = Counter(map(tuple, route_summaries_merged(spark, sf001, **kwargs).collect()))
    second = Counter(map(tuple, route_summaries_merged(spark, sf001, **kwargs).collect()))
    assert first == second


def test_route_summary_export_replaces_rather_than_doubles(spark, sf001, scratch):
    from plinth.plans.route_jobs import route_summary_export
    db = scratch_database(spark, scratch)
    kwargs = dict(table=f"{db}.routes_export", folder=f"{scratch}/pq", view="export_v")
    once = route_summary_export(spark, sf001, **kwargs).count()
    twice = route_summary_export(spark, sf001, **kwargs).count()
    assert once == twice > 0
    total = spark.read.parquet(table_path(sf001, "route_summaries")).count()
    assert spark.table(f"{db}.routes_export").count() == total


def test_spread_text_scan_still_prunes_columns(spark, sf001):
    from plinth.plans import text_jobs
    text = plan(text_jobs.word_frequencies(spark, sf001))
    assert "ReadSchema: struct<text:string>" in text


def test_route_filters_reach_the_flight_scan(spark, sf001):
    text = plan(flight_jobs.route_late_flights(spark, sf001, origin="AAA", destination="BBB"))
    assert "EqualTo(origin,AAA)" in text and "EqualTo(destination,BBB)" in text


def test_spread_input_only_touches_few_partition_inputs(spark):
    from plinth.operators.parallelism import spread_input
    wide = spark.range(0, 1000, numPartitions=64)
    assert spread_input(wide, min_partitions=8, min_bytes=0) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    assert spread_input(narrow, min_partitions=8, min_bytes=0)._jdf.rdd().getNumPartitions() == 8
    assert spread_input(narrow, min_partitions=8, min_bytes=1 << 40) is narrow
