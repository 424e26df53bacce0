"""Mix the sources of a corpus to target weights.

A source's natural weight is its share of all tokens.  Raising the shares to a power between 0 and 1 and
normalising them again lifts small sources; the lower the power, the more even the mix.  The power is
found by bisection: the most even mix that repeats no source more often than allowed, or the mix that
reaches a wanted entropy.

The weights are then realised as passes over each source.  Every pass is a permutation of the source's
documents by hash, and a source's last pass ends where its budget of tokens is used up.  The stream is
divided into blocks that each hold all sources by weight.  Everything is a Spark expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.columns import free_name, own_columns
from faregrid.sources.workspace import materialize, new_run_dir

#: Powers tried at once between the two ends of an interval.
_PROBES = 63


def _bisect(table: DataFrame, measure: Callable, enough: Callable[[float], bool], rounds: int = 5) -> float:
    """The smallest power for which ``measure``, an aggregate over the sources, is enough; 1 if none is.
    Each pass over the table tries 63 powers at once and so halves the interval six times."""
    low, high = 0.0, 1.0
    for _ in range(rounds):
        powers = [low + (high - low) * i / (_PROBES + 1) for i in range(_PROBES + 2)]
        tried = table.select("*", F.explode(F.lit(powers)).alias("power")).groupBy("power").agg(measure(F.col("power")).alias("value"))
        good = sorted(r.power for r in tried.collect() if r.value is not None and enough(r.value))
        if not good:
            return 1.0
        if good[0] == low:
            return low
        low, high = max(p for p in powers if p < good[0]), good[0]
    return high


def source_plan(sizes: DataFrame, max_repeats: float | None = None, entropy: float | None = None) -> DataFrame:
    """(source, tokens, share, weight, repeats) from (source, tokens): each source's weight in the mix, and
    how many passes over it give that weight when the source that needs fewest is read once.

    Give either ``max_repeats``, the most passes over any source, or ``entropy``, the least entropy of the
    weights in bits.  Sources without tokens are read once."""
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    totals = sizes.agg(F.sum("tokens").alias("total"), F.max("tokens").alias("largest")).first()
    total, largest = totals.total or 1, totals.largest or 1
    full = sizes.where("tokens > 0").select((F.col("tokens") / total).alias("share"))
    if max_repeats is not None:
        if max_repeats < 1:
            raise ValueError("every source is read at least once")
        power = _bisect(full, lambda p: F.max(F.pow(F.lit(largest / total) / F.col("share"), 1 - p)), lambda v: v <= max_repeats)
    else:
        def bits(p):  # of the normalised powers, from two sums
            w = F.pow("share", p)
            return F.log2(F.sum(w)) - F.sum(w * F.log2(w)) / F.sum(w)

        power = 1 - _bisect(full, lambda p: bits(1 - p), lambda v: v >= entropy)
    norm = full.agg(F.sum(F.pow("share", F.lit(power)))).first()[0] or 1.0
    share = F.col("tokens") / total
    weight = F.when(F.col("tokens") > 0, F.pow(share, F.lit(power)) / norm).otherwise(0.0)
    repeats = F.when(F.col("tokens") > 0, F.pow(F.lit(largest / total) / share, F.lit(1 - power))).otherwise(1.0)
    return sizes.select("source", "tokens", share.alias("share"), weight.alias("weight"), repeats.alias("repeats"))


def _with_tokens(docs: DataFrame) -> DataFrame:
    """Documents with ``_tokens``, the number of words, and ``_source``, empty if null."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.withColumn("_tokens", words.cast("long")).withColumn("_source", F.coalesce("source", F.lit("")))


def mix_sources(docs: DataFrame, max_repeats: float | None = None, entropy: float | None = None, block_tokens: int = 1_000_000) -> DataFrame:
    """(doc_id, source, copy, block, place, n_tokens, weight): a row for each time a document is read.

    Blocks follow each other in the stream, and ``place`` orders a block's rows.  Each source spreads
    evenly over all blocks.  Every document is read at least once; the documents of a source differ by one
    reading at most.  Rows with equal doc_id keep apart; a null source is a source of its own, named ''."""
    work = new_run_dir(docs.sparkSession, "mix")
    rows = _with_tokens(docs).select("doc_id", F.col("_source").alias("source"), F.col("_tokens").alias("n_tokens"))
    rows = materialize(rows, f"{work}/rows")
    plan = materialize(_plan(rows, max_repeats, entropy), f"{work}/plan")
    # A permutation for each pass, cut into hash ranges, so that no source is summed up in one task.  With the square
    # root of the documents as their number, a range has no more rows than a source has ranges.
    passes = rows.join(plan.select("source", "repeats"), "source").select(
        "doc_id", "source", "n_tokens", "repeats", F.explode(F.sequence(F.lit(1), F.ceil(F.col("repeats") - 1e-9).cast("int"))).alias("copy"))
    ranges = max(1, math.isqrt(rows.count()))
    draw = F.xxhash64("copy", "source", "doc_id")
    passes = passes.withColumn("_draw", draw).withColumn("_range", F.pmod(F.shiftrightunsigned("_draw", 33), F.lit(ranges)))
    sums = passes.groupBy("source", "copy", "_range").agg(F.sum("n_tokens").alias("_in_range"))
    earlier = Window.partitionBy("source").orderBy("copy", "_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = materialize(sums.withColumn("_before", F.coalesce(F.sum("_in_range").over(earlier), F.lit(0))), f"{work}/ranges")
    inside = Window.partitionBy("source", "copy", "_range").orderBy("_draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    within = passes.withColumn("_inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    placed = within.join(sums.select("source", "copy", "_range", "_before"), ["source", "copy", "_range"])
    placed = placed.join(plan.select("source", "tokens", "weight"), "source").withColumn("_at", F.col("_before") + F.col("_inside"))
    budget = F.col("tokens") * F.col("repeats")
    stream = plan.agg(F.sum(F.col("tokens") * F.col("repeats"))).first()[0] or 0.0
    blocks = max(1, math.ceil(stream / block_tokens))
    return placed.where((F.col("copy") == 1) | (F.col("_at") < budget)).select(
        "doc_id", "source", "copy",
        F.least(F.floor(F.col("_at") * blocks / F.greatest(budget, F.lit(1.0))), F.lit(blocks - 1)).cast("long").alias("block"),
        F.xxhash64(F.lit("place"), "_draw").alias("place"), "n_tokens", "weight")


def _plan(rows: DataFrame, max_repeats: float | None, entropy: float | None) -> DataFrame:
    work = new_run_dir(rows.sparkSession, "mix-sizes")
    return source_plan(materialize(rows.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), work), max_repeats, entropy)


def repeat_documents(docs: DataFrame, max_repeats: float | None = None, entropy: float | None = None) -> DataFrame:
    """The rows of ``docs``, all columns as they are, each as often as ``mix_sources`` reads it."""
    times, turn = free_name(docs, "times"), free_name(docs, "turn")
    copies = mix_sources(docs, max_repeats, entropy).where("copy > 1").groupBy("doc_id").agg(F.max("copy").alias(times))
    again = docs.join(copies, "doc_id", "left").withColumn(turn, F.explode(F.sequence(F.lit(1), F.coalesce(times, F.lit(1)))))
    return again.select(own_columns(docs))
