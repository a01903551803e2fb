"""Wall-clock times read the same in every session zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from recordflow.functions.text import long_time, short_time, wall_seconds
from recordflow.operators.events import minutes_between


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_an_hour_that_clocks_skip(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(dt.datetime(2026, 3, 8, 1, 30), dt.datetime(2026, 3, 8, 2, 30, 5))]
        df = spark.createDataFrame(rows, "a timestamp_ntz, ts timestamp_ntz")
        row = df.select(
            short_time("ts"), long_time("ts"), minutes_between(F.col("a"), F.col("ts")).cast("string"),
            wall_seconds("ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("02:30:05", "08/MAR/2026 02:30:05", "60.08", 1772937005)
