"""Feed specifications: the fixed CSV schemas of the two monthly feeds and their column roles.

Each feed is delivered as one CSV file per month, ``<feed>_<N>.csv``.  Columns bind by position
to a fixed schema; the monthly job keeps a subset of them, and a null in any kept column rejects
the row.  Trips and fares are matched on the trip identity within a month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Trip identity: a fare belongs to the trip with equal values of these columns in the same month.
TRIP_KEYS = ("medallion", "hack_license", "vendor_id", "pickup_datetime")
# The join also includes the delivery month, so equal keys in different month files never match.
JOIN_KEYS = ("month", *TRIP_KEYS)

# Column counted by the removed-rows audit: rows with a null medallion are in neither count.
AUDIT_COUNT_COLUMN = "medallion"

# How every reader of delivered lines parses them: a quote inside a quoted field is doubled, a time is
# complete or a bare date, and fields beyond the schema never stop a scan.
MOST_FIELDS = 1_000_000
CSV_OPTIONS = {"sep": ",", "escape": '"', "timestampNTZFormat": "yyyy-MM-dd[ HH:mm:ss]", "maxColumns": str(MOST_FIELDS)}


@dataclass(frozen=True)
class FeedSpec:
    """A monthly CSV feed: its name, positional schema and the columns the job keeps."""

    name: str
    schema: T.StructType
    kept: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields)

    @property
    def pruned(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.kept)

    @property
    def required(self) -> tuple[str, ...]:
        # Every kept column is also required: a null in it rejects the row.
        return self.kept

    @property
    def table_schema(self) -> T.StructType:
        """Schema of the typed table: the CSV columns followed by ``month``."""
        return T.StructType([*self.schema.fields, T.StructField("month", T.IntegerType(), True)])

    @property
    def staged_schema(self) -> T.StructType:
        """Schema of the staged table: kept columns followed by ``month``."""
        by_name = {f.name: f for f in self.schema.fields}
        return T.StructType([*(by_name[c] for c in self.kept), T.StructField("month", T.IntegerType(), True)])


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


COORD = T.DecimalType(9, 6)

# The trip feed: 14 columns in file order.
TRIP = FeedSpec(
    name="trip_data",
    schema=_fields([
        ("medallion", T.StringType()),
        ("hack_license", T.StringType()),
        ("vendor_id", T.StringType()),
        ("rate_code", T.IntegerType()),
        ("store_and_fwd_flag", T.StringType()),
        ("pickup_datetime", T.TimestampNTZType()),
        ("dropoff_datetime", T.TimestampNTZType()),
        ("passenger_count", T.IntegerType()),
        ("trip_time_in_secs", T.IntegerType()),
        ("trip_distance", T.FloatType()),
        ("pickup_longitude", COORD),
        ("pickup_latitude", COORD),
        ("dropoff_longitude", COORD),
        ("dropoff_latitude", COORD),
    ]),
    kept=("medallion", "hack_license", "vendor_id", "pickup_datetime",
          "trip_time_in_secs", "trip_distance", "pickup_longitude", "pickup_latitude"),
)

# The fare feed: 11 columns in file order; money is 32-bit float.
FARE = FeedSpec(
    name="trip_fare",
    schema=_fields([
        ("medallion", T.StringType()),
        ("hack_license", T.StringType()),
        ("vendor_id", T.StringType()),
        ("pickup_datetime", T.TimestampNTZType()),
        ("payment_type", T.StringType()),
        ("fare_amount", T.FloatType()),
        ("surcharge", T.FloatType()),
        ("mta_tax", T.FloatType()),
        ("tip_amount", T.FloatType()),
        ("tolls_amount", T.FloatType()),
        ("total_amount", T.FloatType()),
    ]),
    kept=("medallion", "hack_license", "vendor_id", "pickup_datetime",
          "fare_amount", "tip_amount", "total_amount"),
)

FEEDS = {TRIP.name: TRIP, FARE.name: FARE}

# The fare measures carried into the merged table.
FARE_MEASURES = ("fare_amount", "tip_amount", "total_amount")

# Columns of the merged table, in order; ``month`` is the partition column.
MERGED_COLUMNS = (*TRIP.kept, "pickup_time", *FARE_MEASURES, "month")

MERGED_SCHEMA = T.StructType([
    *TRIP.staged_schema.fields[:-1],
    T.StructField("pickup_time", T.StringType(), True),
    *(f for f in FARE.schema.fields if f.name in FARE_MEASURES),
    T.StructField("month", T.IntegerType(), True),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("file", T.StringType(), True),
    T.StructField("file_number", T.StringType(), True),
    T.StructField("total_rows", T.LongType(), True),
    T.StructField("rows_removed", T.LongType(), True),
    T.StructField("removed_pct", T.DoubleType(), True),
])
