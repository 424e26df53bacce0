"""Token files and counts against the tokenizer itself; the language network on held-out texts."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faregrid.llm import language, queries, token_counts, token_files

ODD = [(5, None), (4, ""), (9, "Don't <|endoftext|> x y Été! ﬁ Σας é\x1c\x85ok 𝒳 123"), (7, "The the THE, 'll |||" * 5000), (9, "again"), (None, "no id"),
       *((k, f"{'=' * 80} a rule between parts {'=-' * 300}") for k in range(10, 14))]


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    stored = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select((F.col("doc_id") + 100).alias("doc_id"), "text")
    return stored.union(spark.createDataFrame(ODD, "doc_id long, text string")).withColumn("start", F.lit("x"))


@pytest.mark.parametrize("ids", [[], [7], [1, 1, 2, 3, 3, 3], list(range(70_000)) + [5] * 9, [0, 2**32 - 1, 1 << 23]])
def test_coding_round_trip(ids):
    ids = np.array(ids, "<u4")
    assert (token_files.decode_ids(*token_files.encode_ids(ids), len(ids)) == ids).all()


def test_files_and_counts_match_the_tokenizer(spark, docs, scratch):
    definition = queries.tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    token_files.write_token_files(docs, f"{scratch}/tokens", definition, 2, block_tokens=20_000)
    got = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in token_files.token_digests(token_files.read_token_files(spark, f"{scratch}/tokens")).collect())
    ids = {}
    for r in docs.collect():
        ids.setdefault(r.doc_id, []).append(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
    assert [i for _, i, _, _ in got] == sorted((i for i, texts in ids.items() for _ in texts), key=lambda i: -1 if i is None else i)
    assert [s for s, *_ in got] == [0, *np.cumsum([n for _, _, n, _ in got])[:-1]]
    want = sorted((str(i), len(x) + 1, zlib.crc32(np.array([*x, 2], "<u4").tobytes())) for i, texts in ids.items() for x in texts)
    assert sorted((str(i), n, crc) for _, i, n, crc in got) == want
    for sample in (16_000, 20):  # nearly all words common, few words common
        counts = Counter((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(docs, definition, sample_docs=sample).collect())
        assert counts == Counter((i, len(text)) for i, texts in ids.items() for text in texts)
    assert token_counts.count_tokens(docs.limit(0), definition).count() == 0


def test_each_row_keeps_its_own_count(spark):
    rows = [(1, "one two  three"), (1, "one two  three"), (1, "one"), (None, "one two  three"), (None, "one"), (None, None), (None, "")]
    docs, definition = spark.createDataFrame(rows, "doc_id long, text string"), queries.tokenizer_definition()
    alone = {t: token_counts.count_tokens(spark.createDataFrame([(1, t)], docs.schema), definition).first()[1:] for t in {t for _, t in rows}}
    assert Counter(map(tuple, token_counts.count_tokens(docs, definition).collect())) == Counter((i, *alone[t]) for i, t in rows)


def test_long_words_are_common_words_too(docs):
    common = token_counts.common_words(docs.select("text"), queries.tokenizer_definition(), 16_000)
    assert token_counts._name(b"=" * 80) in common and max(map(len, common)) <= 64


def test_language_on_held_out_documents(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_language_model(stored.where(~held))
    right = language.predict_language(stored.where(held), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 34 %!", "x"), (4, "the end", "x")], "doc_id long, text string, score string")
    out = {r.doc_id: (r.lang_pred == "und", r.score > 0) for r in language.predict_language(odd, model).collect()}
    assert out == {1: (True, False), 2: (True, False), 3: (True, False), 4: (False, True)}
    left = language.drop_unknown_language(odd, model)
    assert left.columns == odd.columns and [r.doc_id for r in left.collect()] == [4]
    assert language.fit_language_model(stored.limit(0)) is None
    assert {r.lang_pred for r in language.predict_language(odd, None).collect()} == {"und"}


def test_score_limit_keeps_good_documents(spark, data_dir, sf001):
    """The limit is checked on labelled documents that the network was not trained on."""
    stored = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_language_model(stored.where(~held))
    more = f"{data_dir}/sf0.1"
    good = spark.read.parquet(f"{more}/documents.parquet").where(held).join(spark.read.parquet(f"{more}/labels.parquet").where("quality = 1"), "doc_id")
    assert language.drop_unknown_language(good, model).count() == good.count() > 500
    # Made-up text in two languages.
    mixed = spark.createDataFrame([(1, "The driver and the passenger are waiting at the station. " * 9 + "Der Fahrer und die Fahrerin warten auf dem Bahnhof. " * 9)], "doc_id long, text string")
    assert language.drop_unknown_language(mixed, model).count() == 1
    scored = language.predict_language(stored, model)
    for limit in (0.5, 0.99):
        left = {r.doc_id for r in language.drop_unknown_language(stored, model, least_score=limit).collect()}
        assert left == {r.doc_id for r in scored.where((F.col("lang_pred") != "und") & (F.col("score") >= limit)).collect()}
