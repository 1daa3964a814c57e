"""Column functions on small hand-written inputs, odd values included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from plinth.functions.dates import format_epoch_millis_utc, hour_bucket_utc, published_year
from plinth.functions.flights import delay_band, flight_status, hour_of, month_of
from plinth.functions.numbers import round_half_away_ratio, strict_int
from plinth.functions.text import split_lines, split_tokens
from plinth.functions.udfs import cube_wrapping


def column(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_int_accepts_signed_ascii_digits_only(spark):
    values = [" 7 ", "+12", "-3", "007", "x", "NA", "1.5", "", None, "1,204", "１２",
              "2147483647", "2147483648", "\t7"]
    assert column(spark, values, strict_int) == [
        7, 12, -3, 7, None, None, None, None, None, None, None, 2147483647, None, None]


def test_open_delay_bands_leave_boundaries_early(spark):
    values = [-1, 60, 120, 360, None, 0, 59, 61, 121, 361]
    assert column(spark, values, delay_band, "v int") == [
        "Early", "Early", "Early", "Early", "Early", "No Delays", "Tolerable Delays",
        "Short Delays", "Long Delays", "Very Long Delays"]


def test_closed_delay_bands_cover_boundaries(spark):
    values = [60, 120, 360, 1]
    assert column(spark, values, lambda c: delay_band(c, closed=True), "v int") == [
        "Short Delays", "Long Delays", "Very Long Delays", "Tolerable Delays"]


def test_flight_status_treats_null_as_delayed(spark):
    assert column(spark, [10, 11, None, -5], flight_status, "v int") == [
        "On-time", "Delayed", "Delayed", "On-time"]


def test_month_and_hour_of_date_text(spark):
    dates = ["01020304", "1x020304", None, "12312359", "12312459", "0102030"]
    assert column(spark, dates, month_of) == [1, None, None, 12, 12, 1]
    assert column(spark, dates, hour_of) == [3, None, None, 23, None, None]


def test_round_half_away_ratio_is_exact(spark):
    df = spark.createDataFrame(
        [(201, 200), (-201, 200), (20099, 20000), (19999, 200), (7, 0), (-1999949, 20000)],
        "s bigint, n bigint")
    got = [r[0] for r in df.select(round_half_away_ratio(F.col("s"), F.col("n"))).collect()]
    # 1.005 -> 1.01 and -1.005 -> -1.01 (half away from zero); 1.00495 -> 1.00 (no double
    # rounding); 99.995 -> 100.00 does not fit decimal(4,2); a zero count gives null.
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("1.00"), None, None, None]


def test_split_lines_handles_every_terminator(spark):
    texts = ["a\nb", "a\r\nb\rc", "a\n", "a\n\n", "", None, "\n", " x \t"]
    assert column(spark, texts, split_lines) == [
        ["a", "b"], ["a", "b", "c"], ["a"], ["a", ""], [], [], [""], [" x \t"]]


def test_split_tokens_follows_jvm_split_rule(spark):
    lines = [" a  b  ", "", "  ", "cat cats Cat", "a\tb c"]
    assert column(spark, lines, split_tokens) == [
        ["", "a", "", "b"], [""], [], ["cat", "cats", "Cat"], ["a\tb", "c"]]


def test_format_epoch_millis_is_utc_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = column(spark, [1700000000999, 0], format_epoch_millis_utc, "v bigint")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == ["2023-11-14 22:13:20Z", "1970-01-01 00:00:00Z"]


def test_hour_bucket_is_utc_hour(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 5, 59, 59),)], "v timestamp")
    assert df.select(hour_bucket_utc(F.col("v"))).first()[0] == dt.datetime(2026, 3, 1, 5, 0)


def test_published_year_accepts_two_formats_and_real_dates(spark):
    values = ["4/11/2025", "04/01/2021", "2020-03-07", "2/29/2023", "2/29/2024", "2023-13-01",
              "2021-1-05", "11/4/21", None, "x", "12/31/1999 "]
    assert column(spark, values, published_year) == [
        2025, 2021, 2020, None, 2024, None, None, None, None, None, None]


def test_cube_wraps_like_64_bit_arithmetic(spark):
    values = [2097151, None, 2097152, -3, 0]
    assert column(spark, values, cube_wrapping, "v bigint") == [
        9223358842721533951, None, -9223372036854775808, -27, 0]
