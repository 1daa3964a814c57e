"""Small hand-built inputs for behaviours that large tables rarely pin down.

Flight, tally and airport rows here are made up for the tests.
"""

import os

from pyspark.sql import functions as F

from plinth.plans import flight_jobs, shop_jobs, tally_jobs
from plinth.sources.files import read_csv_inferred, read_csv_strings, write_csv


def write_table(spark, folder, name, rows, ddl):
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite") \
        .parquet(os.path.join(folder, f"{name}.parquet"))


def test_tally_total_counts_rows_with_a_count(spark, scratch):
    write_table(spark, scratch, "color_tallies",
                [("CA", "Red", 5), ("CA", "Red", 7), ("CA", "Red", None), ("CA", "Red ", 9),
                 (None, "Blue", None), ("TX", "red", 1)],
                "state string, color string, count int")
    got = {(r.state, r.color): r.total for r in tally_jobs.color_counts_by_state(spark, scratch)
           .collect()}
    assert got == {("CA", "Red"): 2, ("CA", "Red "): 1, (None, "Blue"): 0, ("TX", "red"): 1}
    pivot = {r.state: (r.Red, r.Blue) for r in tally_jobs.color_state_pivot(spark, scratch)
             .collect()}
    assert pivot == {"CA": (2, 0), None: (0, 0), "TX": (0, 0)}


def test_pivot_keeps_destinations_flown_only_in_other_months(spark, scratch):
    rows = [("01011200", "10", "100", "HUB", "AAA"), ("01021200", "21", "100", "HUB", "AAA"),
            ("02011200", "x", "100", "HUB", "AAA"), ("03011200", "5", "100", "HUB", "MAR"),
            (None, "7", "100", "HUB", "AAA"), ("01011200", "1", "100", "ELS", "AAA")]
    write_table(spark, scratch, "flight_delays", rows,
                "date string, delay string, distance string, origin string, destination string")
    got = {r.destination: tuple(r)[1:] for r in
           flight_jobs.origin_delay_pivot(spark, scratch, origin="HUB").collect()}
    from decimal import Decimal
    assert got == {"AAA": (Decimal("15.50"), 21, None, None), "MAR": (None, None, None, None)}


def test_csv_inference_drops_leading_zeros_but_text_keeps_them(spark, scratch):
    df = spark.createDataFrame([("01020304", "x")], "date string, origin string")
    write_csv(df, f"{scratch}/csv")
    assert read_csv_inferred(spark, f"{scratch}/csv").first()["date"] == 1020304
    assert read_csv_strings(spark, f"{scratch}/csv").first()["date"] == "01020304"


def test_bucketed_tables_record_their_buckets(spark, sf0001, scratch):
    db = "plinth_test_buckets"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{scratch}/db'")
    shop_jobs.users_orders_bucketed_join(spark, sf0001, buckets=4, database=db)
    assert {t.name for t in spark.catalog.listTables(db)} >= {"users_bucketed", "orders_bucketed"}
    for t in ("users_bucketed", "orders_bucketed"):
        info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {db}.{t}").collect()}
        assert info.get("Num Buckets") == "4"
        assert info.get("Bucket Columns") in ("[`uid`]", "[`users_id`]")


def test_persisted_table_levels(spark):
    from pyspark import StorageLevel

    from plinth.plans.layout_jobs import squares
    table = squares(spark, 10)
    table.persist(StorageLevel.DISK_ONLY)
    try:
        assert table.storageLevel == StorageLevel.DISK_ONLY
        assert table.agg(F.sum("square")).first()[0] == sum(i * i for i in range(10))
    finally:
        table.unpersist()
