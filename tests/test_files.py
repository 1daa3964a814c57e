"""Write-then-read round trips for every file format, with awkward values.

The rows are made up for the tests: quotes, commas, tabs, accents, empty strings and nulls.
"""

import json
import os

import pytest
from pyspark.sql import types as T

from plinth.plans.route_jobs import copy_avro
from plinth.sources.files import (read_avro, read_csv_inferred, read_csv_strings, read_delimited,
                                  read_json_declared, read_json_inferred, read_json_multiline,
                                  read_orc, read_text_files, view_over_files, write_avro,
                                  write_csv, write_orc, write_parquet)
from plinth.sources.tables import BLOG_POST_SCHEMA

TEXT_ROWS = [("Red ", " CA", "a, \"quoted\" one", 7), ("", None, "Côte d'Ivoire", None),
             ("tab\there", "x", "", 0), (None, "", None, -3)]
TEXT_SCHEMA = "a string, b string, c string, n int"


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_strings_round_trip_keeps_spaces_empties_and_nulls(spark, scratch):
    df = spark.createDataFrame(TEXT_ROWS, TEXT_SCHEMA)
    write_csv(df, f"{scratch}/csv")
    back = read_csv_strings(spark, f"{scratch}/csv")
    expected = sorted((tuple(None if v is None else str(v) for v in r) for r in TEXT_ROWS),
                      key=repr)
    assert as_set(back) == expected


def test_csv_fields_may_span_lines(spark, scratch):
    rows = [("one\ntwo", "x"), ("y", None)]
    write_csv(spark.createDataFrame(rows, "a string, b string"), f"{scratch}/csv")
    assert as_set(read_csv_strings(spark, f"{scratch}/csv", multi_line=True)) == sorted(rows, key=repr)


def test_large_csv_files_are_read_by_several_tasks(spark, scratch):
    write_csv(spark.range(200_000).selectExpr("cast(id as string) a", "'text' b").coalesce(1), f"{scratch}/csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300000")
    try:
        back = read_csv_strings(spark, f"{scratch}/csv")
        parts = back.selectExpr("spark_partition_id() p").distinct().count()
        assert parts > 1 and back.distinct().count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_inferred_types_integers(spark, scratch):
    df = spark.createDataFrame(TEXT_ROWS, TEXT_SCHEMA)
    write_csv(df, f"{scratch}/csv")
    write_csv(df, f"{scratch}/csv")  # overwriting, not appending
    back = read_csv_inferred(spark, f"{scratch}/csv")
    assert back.schema["n"].dataType == T.IntegerType()
    assert sorted(map(tuple, back.collect()), key=str) == sorted(TEXT_ROWS, key=str)


def test_tab_separated_with_bare_carriage_returns(spark, scratch):
    df = spark.createDataFrame(TEXT_ROWS, TEXT_SCHEMA).drop("n")
    write_csv(df, f"{scratch}/tsv", sep="\t", line_sep="\r")
    raw = "".join(open(os.path.join(f"{scratch}/tsv", f), encoding="utf-8", newline="").read()
                  for f in os.listdir(f"{scratch}/tsv") if f.endswith(".csv"))
    assert "\n" not in raw and "\r" in raw
    back = read_delimited(spark, f"{scratch}/tsv", sep="\t",
                          schema="a string, b string, c string")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [r[:3] for r in TEXT_ROWS], key=str)


def test_json_lines_declared_schema_keeps_arrays_and_nulls(spark, scratch):
    rows = [(1, "A", "B", "u" * 500, "1/2/2025", None, ["x", "y", "x"]),
            (2, "Ä", "O'Neil", "u", None, 10001, []),
            (3, "C", "D", "u", "2020-01-01", 5, None)]
    df = spark.createDataFrame(rows, BLOG_POST_SCHEMA)
    df.write.mode("overwrite").json(f"{scratch}/json")
    back = read_json_declared(spark, f"{scratch}/json", BLOG_POST_SCHEMA)
    assert back.schema == BLOG_POST_SCHEMA and as_set(back) == sorted(rows, key=repr)


def test_json_inferred_gives_longs_and_doubles(spark, scratch):
    df = spark.createDataFrame([(1, 2.5, "x", None), (2, -1.0, None, 7)],
                               "id long, lat double, s string, temp long")
    df.write.mode("overwrite").json(f"{scratch}/json")
    back = read_json_inferred(spark, f"{scratch}/json")
    types = {f.name: f.dataType for f in back.schema.fields}
    assert types == {"id": T.LongType(), "lat": T.DoubleType(), "s": T.StringType(),
                     "temp": T.LongType()}


def test_multiline_json_records(spark, scratch):
    os.makedirs(f"{scratch}/ml")
    one = {"id": 1, "first": "A", "last": "B", "url": "u", "published": None, "hits": 3,
           "campaigns": ["p", "p"]}
    many = [{"id": 2, "first": "C", "last": "D", "url": "v", "published": "2020-01-01",
             "hits": None, "campaigns": []}]
    with open(f"{scratch}/ml/one.json", "w") as fh:
        json.dump(one, fh, indent=4)
    with open(f"{scratch}/ml/many.json", "w") as fh:
        json.dump(many, fh, indent=2)
    back = read_json_multiline(spark, f"{scratch}/ml", BLOG_POST_SCHEMA)
    assert as_set(back) == sorted([(1, "A", "B", "u", None, 3, ["p", "p"]),
                                   (2, "C", "D", "v", "2020-01-01", None, [])], key=repr)


def test_avro_orc_parquet_round_trips(spark, scratch):
    df = spark.createDataFrame(TEXT_ROWS, TEXT_SCHEMA)
    write_avro(df, f"{scratch}/avro")
    write_orc(df, f"{scratch}/orc")
    write_parquet(df, f"{scratch}/parquet")
    write_parquet(df, f"{scratch}/parquet")
    for back in (read_avro(spark, f"{scratch}/avro/*.avro"), read_orc(spark, f"{scratch}/orc"),
                 view_over_files(spark, "pq_view", "parquet", f"{scratch}/parquet"),
                 view_over_files(spark, "avro_view", "avro", f"{scratch}/avro")):
        assert sorted(map(tuple, back.collect()), key=str) == sorted(TEXT_ROWS, key=str)


def test_avro_copy_refuses_output_inside_input(spark, scratch):
    write_avro(spark.range(3), f"{scratch}/in")
    with pytest.raises(ValueError):
        copy_avro(spark, f"{scratch}/*", f"{scratch}/out")
    assert copy_avro(spark, f"{scratch}/in/*.avro", f"{scratch}/out").count() == 3


def test_text_files_one_row_per_line(spark, scratch):
    with open(f"{scratch}/t.txt", "w") as fh:
        fh.write("a b\n\nc\n")
    assert [r[0] for r in read_text_files(spark, f"{scratch}/t.txt").collect()] == ["a b", "", "c"]


def test_fields_without_any_value_are_typed_nulls(spark, scratch):
    from plinth.sources.files import read_json_inferred
    expected = T.StructType().add("a", "long").add("b", "long").add("c", T.ArrayType(T.StringType()))
    spark.createDataFrame([('{"a": 1, "b": null}',), ('{"a": null}',)], "value string").write.text(f"{scratch}/json")
    found = read_json_inferred(spark, f"{scratch}/json", expected)
    assert {f.name: f.dataType for f in found.schema} == {f.name: f.dataType for f in expected}
    assert sorted(map(tuple, found.select("a", "b", "c").collect()), key=str) == [(1, None, None), (None, None, None)]
    assert read_json_inferred(spark, f"{scratch}/json").columns == ["a"]
