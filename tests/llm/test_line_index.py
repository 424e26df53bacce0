"""Shared lines against a plain version, and an index that forgets what is deleted."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from faregrid.llm.cuckoo import CuckooFilter
from faregrid.llm.line_index import LineIndex

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_clean(rows):
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) not in holders or min(holders[key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def cleaned(index, df):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in index.clean(df).collect()}


ROWS = [
    (3, "  A shared LINE here\nonly in three\n\nshort"), (1, "a shared line here\t\nshort\nÀ line with an accent"),
    (7, "a shared line here\na shared line here\nà line with an accent"), (4, None), (5, ""), (6, "short\nÀ line with an accent\n"),
    (9, "nine chars\n123456789\n" * 3), (8, "x" * 50_000 + "\nnine chars"),
]


def test_clean_matches_plain_version_and_deletion_restores(spark, scratch):
    schema = "doc_id long, text string"
    index = LineIndex.create(spark, f"{scratch}/index", 100)
    first, later = spark.createDataFrame(ROWS[:4], schema), spark.createDataFrame(ROWS[4:], schema)
    index.insert(first)
    assert cleaned(index, first) == plain_clean(ROWS[:4])
    index.insert(later)
    assert cleaned(index, first.union(later)) == plain_clean(ROWS)
    index.delete(first)
    assert cleaned(index, later) == plain_clean(ROWS[4:])
    index.insert(first)
    assert cleaned(index, first.union(later)) == plain_clean(ROWS)


def test_empty_table_and_rows_without_id(spark, scratch):
    index = LineIndex.create(spark, f"{scratch}/index", 1)
    docs = spark.createDataFrame([(None, "a line of some length"), (None, "a line of some length")], "doc_id long, text string")
    index.insert(docs.limit(0))
    assert index.clean(docs.limit(0)).count() == 0
    index.insert(docs)
    assert [r.n_dropped for r in index.clean(docs).collect()] == [0, 0]


@pytest.mark.parametrize("small_first", [True, False])
def test_deletion_keeps_held_lines_in_filters_of_any_size(spark, scratch, small_first):
    """With a small and a large filter per shard, lines of deleted documents must leave the one that holds them."""
    index = LineIndex.create(spark, f"{scratch}/index", 1)
    lines = lambda name, n: spark.range(n // 100).select(
        F.col("id") * 10 + len(name), F.concat_ws("\n", F.transform(F.sequence(F.lit(1), F.lit(100)), lambda k: F.concat(F.lit(f"{name} line "), "id", F.lit(" "), k)))).toDF("doc_id", "text")
    small, large = lines("kept", 20_000), lines("deleted", 400_000)
    for docs in (small, large) if small_first else (large, small):
        index.insert(docs)
    index.delete(large)
    step = index._step()
    filters = {}
    for r in index._read("filters", step).where((F.col("step") == step) & (F.col("shard") >= 0)).collect():
        filters.setdefault(r.shard, []).append(CuckooFilter.from_bytes(bytes(r.filter)))
    held = index._lines(small, 1).toPandas()
    for shard, keys in held.groupby("shard"):
        keys = keys["high"].to_numpy().view(np.uint64)
        assert np.any([f.contains(keys) for f in filters[shard]], axis=0).all()
    gone = index._lines(large, 1).limit(50_000).toPandas()
    left = [np.any([f.contains(keys["high"].to_numpy().view(np.uint64)) for f in filters[shard]], axis=0).mean() for shard, keys in gone.groupby("shard")]
    assert max(left) < 0.01


def test_insertion_in_parts(spark, scratch):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    index = LineIndex.create(spark, f"{scratch}/index", 100)
    index.insert(docs, parts=3)
    assert cleaned(index, docs) == plain_clean(ROWS)


def test_filter_knows_what_it_holds():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 50_000, np.uint64) * np.uint64(2)
    held, others = keys[:30_000], keys[30_000:]
    f = CuckooFilter.from_bytes(CuckooFilter.of(held).to_bytes())
    assert f.contains(held).all()
    assert f.contains(others).mean() < 0.001
    f.remove(held[:10_000])
    assert f.contains(held[10_000:]).all()
    assert f.contains(held[:10_000]).mean() < 0.001
