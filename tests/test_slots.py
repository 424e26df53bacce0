"""The pickup slot label, hour truncation and slot start on every minute of a day, under UTC and
under a daylight-saving zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faregrid.functions import slots


def expected_label(hour: int, minute: int) -> str:
    offset = 0 if minute <= 7 else 15 if minute <= 20 else 30 if minute <= 35 else 45 if minute <= 50 else 60
    mod = (hour * 60 + offset) % 1440
    return f"{mod // 60:02d}:{mod % 60:02d}"


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_every_minute_of_a_daylight_saving_day(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 2024-03-10 is the spring-forward night in New York: 02:00-02:59 does not exist there.
        start = dt.datetime(2024, 3, 10)
        rows = [(start + dt.timedelta(minutes=i, seconds=59 if i % 2 else 0),) for i in range(1440)]
        df = spark.createDataFrame(rows, "ts timestamp_ntz")
        got = df.select(
            "ts",
            slots.pickup_slot("ts").alias("label"),
            slots.trunc_hour("ts").alias("hour"),
            slots.slot_start("ts").alias("start"),
            slots.format_hhmm("ts").alias("hhmm"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert len(got) == 1440
    labels = set()
    for r in got:
        assert r.label == expected_label(r.ts.hour, r.ts.minute)
        assert r.hour == r.ts.replace(minute=0, second=0)
        offset = int(r.label[:2]) * 60 + int(r.label[3:]) - r.ts.hour * 60
        assert r.start == r.hour + dt.timedelta(minutes=offset % 1440 if offset >= 0 else offset + 1440)
        assert r.hhmm == f"{r.ts.hour:02d}:{r.ts.minute:02d}"
        labels.add(r.label)
    assert len(labels) == 96


@pytest.mark.parametrize(
    "ts,label",
    [
        ("2013-01-05 10:00:00", "10:00"),
        ("2013-01-05 10:07:59", "10:00"),
        ("2013-01-05 10:08:00", "10:15"),
        ("2013-01-05 10:20:59", "10:15"),
        ("2013-01-05 10:21:00", "10:30"),
        ("2013-01-05 10:35:59", "10:30"),
        ("2013-01-05 10:36:00", "10:45"),
        ("2013-01-05 10:50:59", "10:45"),
        ("2013-01-05 10:51:00", "11:00"),
        ("2013-12-31 23:59:59", "00:00"),
        ("2024-03-10 02:30:00", "02:30"),
    ],
)
def test_slot_boundaries(spark, ts, label):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(ts),)], "ts timestamp_ntz")
    assert df.select(slots.pickup_slot("ts")).first()[0] == label


def test_slot_start_crosses_year_and_null_stays_null(spark):
    df = spark.createDataFrame([(dt.datetime(2013, 12, 31, 23, 52),), (None,)], "ts timestamp_ntz")
    got = df.select(slots.slot_start("ts").alias("s"), slots.pickup_slot("ts").alias("l")).collect()
    assert got[0].s == dt.datetime(2014, 1, 1, 0, 0) and got[0].l == "00:00"
    assert got[1].s is None and got[1].l is None


def test_not_rounding_to_nearest_quarter(spark):
    df = spark.range(60).select(F.col("id").cast("int").alias("m"))
    got = {r.m: r.o for r in df.select("m", slots.minute_bucket("m").alias("o")).collect()}
    differs = sorted(m for m, o in got.items() if o != round(m / 15) * 15)
    assert differs == [21, 22, 36, 37, 51, 52]
