"""The job from delivered CSV files: parsing, month discovery, audit, merge, reruns and restarts.

The CSV rows below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from faregrid.feeds import TRIP

TRIP_CSV = """medallion,hack_license,vendor_id,rate_code,store_and_fwd_flag,pickup_datetime,dropoff_datetime,passenger_count,trip_time_in_secs,trip_distance,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude
A,h1,CMT,1,N,2013-01-05 10:07:59,2013-01-05 10:17:59,1,600,1.5,-73.98,40.75,-73.97,40.76
B,h2,VTS,,,2013-01-31 23:51:00,,,300,0.5,0,0,,
C,h3,CMT,1,N,2013-01-06 08:21:00,2013-01-06 08:31:00,2,600,2.0,-73.99,40.73,-73.95,40.77
D,h4,CMT,1,N,2013-01-07 09:00:00,2013-01-07 09:10:00,1,600,1.0,-1234.5,40.7,-73.9,40.7
,h5,VTS,1,N,2013-01-08 09:00:00,2013-01-08 09:10:00,1,600,1.0,-73.9,40.7,-73.9,40.7
F,h6,VTS,1,N,2013-01-09 12:36:00,2013-01-09 12:46:00,1,600,NaN,-73.9,40.7,-73.9,40.7
G,h7,CMT,1,N,2013-01-10 14:08:00,2013-01-10 14:18:00,1,600,3.0,-73.9,40.7,-73.9,40.7
H,h8,CMT,1,N,2013-01-11 15:00:00,2013-01-11 15:10:00,1,600,1.0,-73.9,40.7,-73.9,40.7
"""

FARE_CSV = """medallion, hack_license, vendor_id, pickup_datetime, payment_type, fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount
A,h1,CMT,2013-01-05 10:07:59,CRD,8.5,0,0.5,2,0,11
B,h2,VTS,2013-01-31 23:51:00,,-4,,,0,,-4
C,h3,CMT,2013-01-06 08:21:00,CSH,9,0,0.5,0,0,9.5
C,h3,CMT,2013-01-06 08:21:00,CRD,9,0,0.5,1,0,10.5
D,h4,CMT,2013-01-07 09:00:00,CSH,6,0,0.5,0,0,6.5
F,h6,VTS,2013-01-09 12:36:00,CSH,7,0,0.5,0,0,7.5
G,h7,CMT,2013-01-10 14:08:00,CRD,12,0,0.5,abc,0,12.5
H,h8,CMT,2013-01-11 15:00:01,CSH,6,0,0.5,0,0,6.5
"""

TRIP_HEADER = TRIP_CSV.splitlines()[0] + "\n"
FARE_HEADER = FARE_CSV.splitlines()[0] + "\n"


def write_delivery(root: str, files: dict[str, str]) -> str:
    for name, text in files.items():
        feed = "trip_data" if name.startswith("trip_data") else "trip_fare"
        os.makedirs(os.path.join(root, feed), exist_ok=True)
        with open(os.path.join(root, feed, name), "w") as fh:
            fh.write(text)
    return root


@pytest.fixture()
def golden(scratch):
    return write_delivery(os.path.join(scratch, "in"), {
        "trip_data_1.csv": TRIP_CSV, "trip_fare_1.csv": FARE_CSV,
        "trip_data_2.csv": TRIP_HEADER, "trip_fare_2.csv": FARE_HEADER,
        "trip_fare_3.csv": FARE_CSV, "trip_data_1.csv.bak": TRIP_CSV,
    })


class Stop(Exception):
    """Raised to stop a run after a chosen number of writes."""


def test_month_writes_replace_only_their_months(spark, sf001, scratch):
    from faregrid.operators.quality import prune
    from faregrid.sources.parquet_months import read_months, write_months

    staged = prune(spark.read.parquet(f"{sf001}/trip_data.parquet"), TRIP)
    root = os.path.join(scratch, "t")
    write_months(staged, root)
    write_months(staged.where((F.col("month") == 2) & (F.col("trip_distance") > 1)), root, [2, 5])
    got = read_months(spark, root, TRIP.staged_schema)
    want = staged.where(~F.col("month").isin(2, 5)).unionByName(
        staged.where((F.col("month") == 2) & (F.col("trip_distance") > 1))
    )
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    assert got.where(F.col("month") == 5).count() == 0
    write_months(staged.where("month = 99"), root, [99])
    assert os.path.isdir(os.path.join(root, "month=99")), "an empty month has a partition"


def test_command_line_runs_the_job(golden, scratch):
    import subprocess
    import sys

    target = os.path.join(scratch, "cli-out")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-m", "faregrid", "--source", golden, "--target", target],
        capture_output=True, text=True, timeout=600, env=env,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert os.path.isdir(os.path.join(target, "merged", "month=1"))
    assert os.path.isdir(os.path.join(target, "audit"))
