"""Source weights, budgets and blocks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from faregrid.llm import mixing


def sizes(spark, tokens):
    return spark.createDataFrame([(f"s{i}", t) for i, t in enumerate(tokens)], "source string, tokens long")


def test_repetition_limit_is_met_exactly(spark):
    plan = {r.source: r for r in mixing.source_plan(sizes(spark, [8000, 1000, 500, 0]), max_repeats=4).collect()}
    assert plan["s2"].repeats == pytest.approx(4, abs=1e-5) and plan["s0"].repeats == 1 and plan["s3"].weight == 0
    power = 1 - math.log(4) / math.log(16)
    raised = [(t / 9500) ** power for t in (8000, 1000, 500)]
    assert [plan[f"s{i}"].weight for i in range(3)] == pytest.approx([x / sum(raised) for x in raised], abs=1e-5)
    assert {r.repeats for r in mixing.source_plan(sizes(spark, [10, 20]), max_repeats=1).collect()} == {1.0}


def test_entropy_target(spark):
    weights = [r.weight for r in mixing.source_plan(sizes(spark, [9000, 900, 100]), entropy=1.2).collect()]
    assert -sum(w * math.log2(w) for w in weights) == pytest.approx(1.2, abs=1e-5)


def corpus(spark):
    rows = [(i, "word " * (i % 7 + 1), "big" if i % 10 else "small") for i in range(3000)]
    return spark.createDataFrame([*rows, (3000, None, None), (3001, "", "big")], "doc_id long, text string, source string")


def test_budgets_and_blocks(spark):
    mixed = mixing.mix_sources(corpus(spark), max_repeats=2.5, block_tokens=1000).cache()
    tokens = {r.source: r.t for r in corpus(spark).groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("t")).collect()}
    read = {r.source: r.t for r in mixed.groupBy("source").agg(F.sum("n_tokens").alias("t")).collect()}
    assert read["small"] == pytest.approx(2.5 * tokens["small"], abs=8)
    times = mixed.groupBy("doc_id", "source").count()
    assert times.count() == 3002
    assert {(r.source, r["count"]) for r in times.select("source", "count").distinct().collect()} == {("big", 1), ("small", 2), ("small", 3), ("", 1)}
    by_block = mixed.groupBy("block").agg(F.sum("n_tokens").alias("t"), F.sum(F.when(F.col("source") == "small", F.col("n_tokens"))).alias("s")).collect()
    assert all(900 < r.t < 1100 and abs(r.s / r.t - read["small"] / sum(read.values())) < 0.03 for r in by_block)


def test_documents_keep_their_columns(spark):
    docs = corpus(spark).withColumn("copy", F.lit("own")).withColumn("weight", F.lit(1))
    out = mixing.repeat_documents(docs, max_repeats=2)
    assert out.columns == docs.columns and out.distinct().count() == 3002 and out.count() == 3302
    assert mixing.repeat_documents(docs.limit(0), max_repeats=2).count() == 0
