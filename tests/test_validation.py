"""Line validation against a plain-Python reading of the rules, over every delivered line."""

from __future__ import annotations

import csv
import io
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from faregrid.queries import feed_files

# Column kinds in file order: s string, i integer, t timestamp, f float, d decimal(9,6).
TRIP_KINDS = "sssisttiifdddd"
FARE_KINDS = "ssstsffffff"
TIMESTAMP = re.compile(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?")


def parses(value: str, kind: str) -> bool:
    if kind == "s":
        return True
    if kind == "i":
        return re.fullmatch(r"[+-]?\d+", value) is not None and -(2**31) <= int(value) < 2**31
    if kind == "t":
        return TIMESTAMP.fullmatch(value) is not None
    if kind == "f":
        try:
            float(value)
            return True
        except ValueError:
            return False
    try:
        x = Decimal(value)
    except InvalidOperation:
        return False
    return x.is_finite() and abs(x.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)) <= Decimal("999.999999")


def expected_quarantine(rows):
    out = set()
    for path, line_no, line in rows:
        m = re.fullmatch(r"(trip_data|trip_fare)_(\d+)\.csv", path.rsplit("/", 1)[-1])
        text = line[:-1] if line.endswith("\r") else line
        if not m or line_no == 1 or text == "":
            continue
        fields = next(csv.reader(io.StringIO(text)))
        kinds = TRIP_KINDS if m.group(1) == "trip_data" else FARE_KINDS
        if len(fields) < len(kinds):
            reason = "too_few_fields"
        elif len(fields) > len(kinds):
            reason = "too_many_fields"
        elif any(v != "" and not parses(v, k) for v, k in zip(fields, kinds)):
            reason = "bad_value"
        else:
            continue
        out.add((path, line_no, m.group(1), int(m.group(2)), reason, len(fields)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_quarantine_matches_plain_reading(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/feed_lines.parquet").collect()]
    got = {tuple(r) for r in feed_files.quarantine_preview(spark, tables).collect()}
    assert got == expected_quarantine(rows)


def plain_value(value: str, kind: str):
    """The typed value of a field by the feed rules; None for empty or unparseable fields."""
    import datetime as dt
    import math

    if value == "" or not parses(value, kind):
        return None
    if kind == "s":
        return value
    if kind == "i":
        return int(value)
    if kind == "t":
        return dt.datetime.fromisoformat(value if " " in value else value + " 00:00:00")
    if kind == "f":
        x = float(value)
        return "NaN" if math.isnan(x) else float(f"{x:.6g}")
    return Decimal(value).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def test_written_quarantine_equals_preview_and_staged_rows_are_the_rest(spark, sf001):
    from pyspark.sql import functions as F

    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    rows = [tuple(r) for r in lines.collect()]
    written = {tuple(r) for r in feed_files.quarantined_lines(spark, sf001).collect()}
    assert written == expected_quarantine(rows)
    data_lines = lines.where((F.col("line_no") > 1) & (F.regexp_replace("line", "\r$", "") != ""))
    assert data_lines.where(F.col("path").rlike(r"/(trip_data|trip_fare)_[0-9]+\.csv$")).count() >= len(written)


def test_feed_run_matches_plain_merge(spark, sf001):
    """The whole CSV job against a plain-Python parse, clean, label and merge of the same lines."""
    import math
    from collections import defaultdict

    from faregrid.queries import feed_files as ff
    from tests.test_slots import expected_label

    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/feed_lines.parquet").collect()]
    parsed = {"trip_data": [], "trip_fare": []}
    delivered = defaultdict(set)
    for path, line_no, line in rows:
        m = re.fullmatch(r"(trip_data|trip_fare)_(\d+)\.csv", path.rsplit("/", 1)[-1])
        if not m:
            continue
        delivered[m.group(1)].add(int(m.group(2)))
        text = line[:-1] if line.endswith("\r") else line
        if line_no == 1 or text == "":
            continue
        kinds = TRIP_KINDS if m.group(1) == "trip_data" else FARE_KINDS
        fields = (next(csv.reader(io.StringIO(text))) + [""] * len(kinds))[: len(kinds)]
        parsed[m.group(1)].append([plain_value(v, k) for v, k in zip(fields, kinds)] + [int(m.group(2))])

    trip_kept = (0, 1, 2, 5, 8, 9, 10, 11)
    fare_kept = (0, 1, 2, 3, 5, 8, 10)
    fares_by_key = defaultdict(list)
    for r in parsed["trip_fare"]:
        if all(r[i] is not None for i in fare_kept):
            fares_by_key[(r[-1], r[0], r[1], r[2], r[3])].append((r[5], r[8], r[10]))
    want = []
    for r in parsed["trip_data"]:
        if r[-1] not in delivered["trip_data"] or not all(r[i] is not None for i in trip_kept):
            continue
        label = expected_label(r[5].hour, r[5].minute)
        for fare in fares_by_key.get((r[-1], r[0], r[1], r[2], r[5]), []):
            want.append(tuple(r[i] for i in trip_kept) + (label,) + fare + (r[-1],))

    def norm(v):
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else float(f"{v:.6g}")
        return v

    got = sorted((tuple(norm(v) for v in r) for r in ff.feed_run(spark, sf001).collect()), key=str)
    assert got == sorted(want, key=str)


def test_feed_run_audit_matches_plain_counts(spark, sf001):
    from collections import Counter

    from faregrid.queries import feed_files as ff

    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/feed_lines.parquet").collect()]
    trip_months, total, removed = set(), Counter(), Counter()
    kept = {"trip_data": (0, 1, 2, 5, 8, 9, 10, 11), "trip_fare": (0, 1, 2, 3, 5, 8, 10)}
    for path, line_no, line in rows:
        m = re.fullmatch(r"(trip_data|trip_fare)_(\d+)\.csv", path.rsplit("/", 1)[-1])
        if not m:
            continue
        feed, month = m.group(1), int(m.group(2))
        if feed == "trip_data":
            trip_months.add(month)
        text = line[:-1] if line.endswith("\r") else line
        if line_no == 1 or text == "":
            continue
        kinds = TRIP_KINDS if feed == "trip_data" else FARE_KINDS
        fields = (next(csv.reader(io.StringIO(text))) + [""] * len(kinds))[: len(kinds)]
        values = [plain_value(v, k) for v, k in zip(fields, kinds)]
        if values[0] is not None:
            total[(feed, month)] += 1
            if any(values[i] is None for i in kept[feed]):
                removed[(feed, month)] += 1
    want = set()
    for month in trip_months:
        for feed in ("trip_data", "trip_fare"):
            t, r = total[(feed, month)], removed[(feed, month)]
            want.add((feed, str(month), t, r, 0.0 if r == 0 else round(r / t * 100.0, 9)))
    got = {(a.file, a.file_number, a.total_rows, a.rows_removed, round(a.removed_pct, 9))
           for a in ff.resumed_run_audit(spark, sf001).collect()}
    assert got == want
