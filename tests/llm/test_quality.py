"""The figures and the verdict against a plain-Python version."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from faregrid.llm import quality


def plain_figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    at = {}
    for i in range(len(words) - 7):
        at.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {j for places in at.values() if len(places) > 1 for i in places for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


SENTENCE = "one two three four five six seven eight nine ten eleven twelve"
ODD = [None, "", " \n\t ", "word", SENTENCE, f"{SENTENCE} {SENTENCE}", f"x {SENTENCE}\n{SENTENCE} y\n\n", "a " * 300, "a b c d e f g h " * 40,
       "ünïcödé 𝒳 words | # *\x0b\x0c mixed\r\n" * 9, "line\nline \nline\n \n \n", " ".join(f"w{i % 997}" for i in range(20_000)),
       "\x85 \xa0   not blanks", " ".join(f"w{i}" for i in range(50)) + " w0 w1 w2 w3 w4 w5 w6 w7 w8"]


def rows(df):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    return {r.doc_id: tuple(r[k] for k in names) for r in df.collect()}


def test_odd_texts(spark):
    df = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    assert rows(quality.judge(df)) == {i: plain_figures(t) for i, t in enumerate(ODD)}
    assert quality.judge(df.limit(0)).count() == 0


def test_stored_documents(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/documents.parquet")
    judged = quality.judge(df)
    assert rows(judged) == {r.doc_id: plain_figures(r.text) for r in df.collect()}
    assert judged.where("base_failed and kept").count() == 0
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    good = judged.join(labels, "doc_id").where("quality = 1 and not base_failed")
    assert good.where("not kept").count() == 0


@pytest.mark.parametrize("order", [["a", "b"], ["b", "a"]])
def test_order_changes_no_verdict(spark, monkeypatch, order):
    rules = {"a": F.col("text").contains("w3 "), "b": F.col("text").contains("w7 ")}
    monkeypatch.setattr(quality, "order_rules", lambda *_: order)
    texts = [" ".join(f"w{i * k}" for i in range(30)) for k in range(1, 9)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.kept for r in quality.judge(df, rules).orderBy("doc_id").collect()] == ["w3 " not in t and "w7 " not in t for t in texts]


def test_of_rules_that_reject_as_much_the_cheaper_comes_first(spark):
    docs = spark.createDataFrame([(i, " ".join(f"word{i + k}" for k in range(150))) for i in range(1500)], "doc_id long, text string")
    half = F.pmod("doc_id", F.lit(2)) == 0
    digest = F.col("text")
    for _ in range(30):
        digest = F.sha2(F.concat("text", digest), 512)
    rules = {"costly": half & (digest != ""), "idle": F.col("n_words") < 0, "cheap": half & (F.col("n_words") > 0)}
    assert quality.order_rules(docs, rules) == ["cheap", "costly", "idle"]
    assert quality.order_rules(docs, dict(reversed(rules.items()))) == ["cheap", "costly", "idle"]
