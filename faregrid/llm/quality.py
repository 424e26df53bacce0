"""Quality rules over whole texts, applied as a cascade that stops at the first rule a document fails.

Every document gets a few base figures.  A document that passes the base limits then meets the further
rules one after another.  Their order does not change the verdict, only the work: on a sample, each
rule's run time and the share of documents it rejects are measured, and rules that reject most for their
cost come first.  Everything is a Spark expression, so texts never leave the JVM.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.sources.workspace import materialize, new_run_dir

_BLANKS = " \t\n\x0b\x0c\r"
_WORD_GAP = r"[\x20\x09-\x0D]+"
#: Words in a window that counts as repeated if it occurs twice.
REPEAT_WINDOW = 8

def default_rules() -> dict[str, Column]:
    """What a document must not be, by name; each rule reads the text or the base figures."""
    n_lines = F.size(F.split("text", "\n"))
    return {
        "symbols": F.col("n_symbols") > 0.3 * F.col("n_words"),
        "repeated_lines": (F.col("n_dup_lines") >= 3) & (F.col("n_dup_lines") > 0.3 * n_lines),
        "word_length": ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")),
        "stutter": F.regexp_count("text", F.lit(r"(?<![^\s])(\S+)\s+\1(?![^\s])")) > 0.2 * F.col("n_words"),
        "few_letters": F.length(F.regexp_replace("text", r"[^\p{L}]+", "")) < 0.6 * F.col("word_chars"),
        "digits": F.regexp_count("text", F.lit(r"\p{Nd}")) > 0.2 * F.col("word_chars"),
        "cut_off_lines": F.regexp_count("text", F.lit(r"(?m)(\.\.\.|\u2026)[\x20\x09\x0B-\x0D]*$")) > 0.3 * n_lines,
        "bullets": F.regexp_count("text", F.lit(r"(?m)^[\x20\x09]*[-*\u2022]")) > 0.9 * n_lines,
    }


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows that occur at least twice; windows are compared by 64-bit hash."""
    k = REPEAT_WINDOW

    def covered(windows: Column) -> Column:
        marked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def count(m: Column) -> Column:
            again = F.filter(m, lambda x, i: F.coalesce(x.h == F.get(m, i - 1).h, F.lit(False)) | F.coalesce(x.h == F.get(m, i + 1).h, F.lit(False)))
            start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
            step = lambda a, i: F.struct((a.n + i + k - F.greatest(a.end, i)).alias("n"), (i + k).alias("end"))
            return F.aggregate(F.array_sort(F.transform(again, lambda x: x.i)), start, step, lambda a: a.n)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_once(marked, count))

    def windows(hashes: Column) -> Column:
        every = F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + j) for j in range(1, k))))
        return _once(F.slice(every, F.lit(1), F.size(hashes) - k + 1), covered)

    return F.when(F.size(words) <= k, 0).otherwise(_once(F.transform(words, lambda w: F.xxhash64(w)), windows))


def with_base_figures(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    text = F.coalesce("text", F.lit(""))
    without = lambda chars: F.length(F.translate(text, chars, ""))
    body = F.btrim(text, F.lit(_BLANKS))
    words = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, _WORD_GAP))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_BLANKS)) != "")
    figures = docs.select(
        "doc_id", text.alias("text"),
        _once(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        without(_BLANKS).cast("long").alias("word_chars"),
        (F.length(text) - without("#*$%&|<>")).cast("long").alias("n_symbols"),
        _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    return figures.select("doc_id", "text", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words").withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))


def order_rules(docs: DataFrame, rules: dict[str, Column], sample_docs: int = 2000, turns: int = 10) -> list[str]:
    """Names of the rules by documents rejected per second, measured on about ``sample_docs`` documents.

    Each rule judges every document ``turns`` times in one job.  What a job takes that only reads the texts is subtracted, so
    the seconds are those of the rule."""
    share = min(1.0, sample_docs / max(1, docs.count()))
    drawn = docs.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    work = new_run_dir(docs.sparkSession, "quality-sample")
    # Written first, so that figures are computed for the sample only.
    figures = with_base_figures(materialize(drawn.select("doc_id", "text"), f"{work}/texts"))
    sample = materialize(figures, f"{work}/figures").where(~F.col("base_failed"))
    again = sample.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.lit(turns))))

    def run(rule: Column) -> tuple[float, int]:
        """(seconds, documents rejected); the first of three runs compiles the rule, and the faster of the others counts."""
        times = []
        for _ in range(3):
            began = time.perf_counter()
            rejected = again.agg(F.count_if(rule)).first()[0]
            times.append(time.perf_counter() - began)
        return min(times[1:]), rejected

    idle = run(F.col("text").isNull())[0]
    worth = {name: rejected / max(seconds - idle, 0.001) for name, (seconds, rejected) in ((n, run(r)) for n, r in rules.items())}
    return sorted(rules, key=lambda name: -worth[name])


def judge(docs: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept) per row.

    A null text has no words and fails.  Repeated rows and rows without doc_id are judged each by itself;
    other columns are ignored; an empty table gives an empty result."""
    rules = default_rules() if rules is None else rules
    figures = with_base_figures(docs.select("doc_id", "text"))
    kept = ~F.col("base_failed")
    for name in order_rules(docs, rules):
        kept = kept & ~F.coalesce(rules[name], F.lit(True))  # AND stops at the first rule that fails
    return figures.withColumn("kept", kept).drop("text")
