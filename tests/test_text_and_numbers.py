"""Number text, field splitting, fees, time text and file headers. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from portfel.functions.clock import utc_text, warsaw_wall_clock
from portfel.functions.money import exact_r2, order_commission
from portfel.functions.text import plain_decimal, plain_double, split_fields


def test_doubles_of_any_size_are_plain_and_lossless(spark):
    values = [1e20, -1e20, 1.234e-17, 5e-324, 1.7976931348623157e308, 12.0, 8.974, 0.0, 12345678.9, 1e7, 1.5e19, -2.5e-9]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_double(F.col("v")).alias("text")).collect()
    assert all("E" not in r["text"] and float(r["text"]) == r["v"] for r in rows)
    assert {r["v"]: r["text"] for r in rows}[1e20] == "1" + "0" * 20


def test_decimals_and_times_are_formatted_without_patterns_or_divisions(spark):
    # Every written order has two decimals and a time, so these steps take most of an export's time.
    values = ["0.5000", "-3.1785", "10.0000", "100.0100", "0.0000"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(F.col("v").cast("decimal(12,4)"), F.lit(0).cast("timestamp").alias("t"))
    made = rows.select(plain_decimal(F.col("v")), utc_text(F.col("t"), "T", "Z"))
    assert [tuple(r) for r in made.collect()] == [(v, "1970-01-01T00:00:00Z") for v in ("0.5", "-3.1785", "10", "100.01", "0")]
    plan = spark.range(1).select(plain_decimal(F.col("id").cast("decimal(12,4)")), utc_text(F.timestamp_seconds("id")))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan and " / " not in plan


@pytest.mark.parametrize("line, fields", [
    ('a;5" RURA;b', ["a", '5" RURA', "b"]), ('"a;b";c', ["a;b", "c"]), (';"say ""x""";', ["", 'say "x"', ""]),
    ('"open;b', ['"open', "b"]), ("a;;b", ["a", "", "b"]), ('x"y;"z";', ['x"y', "z", ""])])
def test_only_a_quote_that_opens_a_field_wraps_it(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0] == fields


def test_fees_keep_all_decimals_until_they_are_rounded(spark):
    one = spark.range(1).select(exact_r2(order_commission(F.lit("150.1282").cast("decimal(18,6)"), F.lit(1)))).first()[0]
    assert one == 5.85


def test_time_text_does_not_depend_on_the_session_zone(spark):
    # The hour that repeats when summer time ends, and the one that is skipped in spring.
    instants = [dt.datetime(2025, 10, 26, h, 30, tzinfo=dt.timezone.utc) for h in (0, 1)] + [dt.datetime(2025, 3, 30, 2, 30, tzinfo=dt.timezone.utc)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        rows = (spark.createDataFrame([(int(t.timestamp()),) for t in instants], "s long").orderBy("s")
                .select(utc_text(F.timestamp_seconds("s"), "T", "Z"), warsaw_wall_clock(F.timestamp_seconds("s")).cast("string")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in rows] == [("2025-03-30T02:30:00Z", "2025-03-30 04:30:00"), ("2025-10-26T00:30:00Z", "2025-10-26 02:30:00"),
                                        ("2025-10-26T01:30:00Z", "2025-10-26 02:30:00")]
