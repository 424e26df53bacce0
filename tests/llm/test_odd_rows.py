"""Every operator and every stage of the pipeline on rows as they should not be: nulls in all columns, empty and very
long texts, repeated rows, ids that occur twice, no rows at all, and columns named like those the operators make."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from faregrid.llm import decontamination, language, licences, mixing, pseudonyms, quality, queries, simhash, token_counts, token_files
from faregrid.llm.line_index import LineIndex

# Made-up texts.
PROSE = "The driver waited at the corner until the last passenger of the evening came out of the old theatre and asked for a ride home."
LEAK = "Which river crosses the capital city and flows past the three oldest bridges before it reaches the northern sea at last?"
CLASHING = ("language", "_language", "times", "turn", "copy", "source_", "fp", "component_id", "leaks", "item_id", "word", "n", "a.b", "lang_pred")
ROWS = [
    (1, PROSE, "en", "web"), (1, PROSE, "en", "web"), (2, PROSE, None, None), (None, PROSE, "en", "web"), (None, None, None, None),
    (3, None, "en", "web"), (4, "", "en", ""), (5, " \n\t\n", "en", "web"), (6, f"Intro. {LEAK} The end.", "en", "books"),
    (7, " ".join(f"word{i % 5003}x" for i in range(300_000)), "en", "books"), (8, "12 34 !?", "en", "web"), (9, "One", "de", "books"), (9, "Another text", "de", "books"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text"))
    return rows.select("*", *(F.concat(F.lit(f"{c}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))).alias(c) for c in CLASHING))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    items = [(1, LEAK), (1, LEAK), (2, None), (None, ""), (3, "short")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(df):
    return Counter(r.doc_id for r in df.select("doc_id").collect())


ALL = Counter(r[0] for r in ROWS)
KEPT = {
    "language": ALL - Counter([None, 3, 4, 5, 8]),
    "near duplicates": ALL - Counter([2, 4, 5]),  # 2 repeats 1; 3, 4 and 5 have no words
    "benchmark leaks": ALL - Counter([6]),
}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_rows_as_they_are(spark, docs, tables, name, stage):
    out = stage(spark, docs, tables)
    assert out.schema.names == docs.schema.names
    kept = ids(out)
    if name == "source mix":
        assert set(kept) == set(ALL) and all(kept[i] >= n for i, n in ALL.items())
    else:
        assert kept == KEPT[name]
    assert {tuple(r) for r in out.collect()} <= {tuple(r) for r in docs.collect()}
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_last_stage(spark, docs, tables):
    assert ids(corpus_pipeline.write_tokens(spark, docs, tables)) == ALL
    assert corpus_pipeline.write_tokens(spark, docs.limit(0), tables).count() == 0


def test_texts_without_any_label_stay(spark, docs, tables):
    assert ids(corpus_pipeline.keep_known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), tables)) == KEPT["language"]


def test_operators_answer_for_every_row(spark, docs, tables, scratch):
    model = language.fit_language_model(docs)
    predicted = language.predict_language(docs, model)
    assert ids(predicted) == ALL and predicted.columns.count("lang_pred") == 1
    groups = simhash.near_duplicate_groups(docs, 3, 3)
    assert ids(groups) == ALL and {(r.doc_id, r.component_id) for r in groups.collect()} >= {(None, 1), (2, 1), (4, 3), (5, 3), (None, 3)}
    assert ids(quality.judge(docs)) == ALL
    assert {r.doc_id for r in quality.judge(docs).where("kept").collect()} >= {1, 2, None}
    assert ids(pseudonyms.pseudonymize_documents(docs, b"k")) == ALL
    assert ids(decontamination.find_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))) == {6: 1}
    assert licences.find_licences(docs, licences.fit_licence_model(docs)).count() == 0
    mixed = mixing.mix_sources(docs, max_repeats=2)
    assert ids(mixed.where("copy = 1")) == ALL
    definition = queries.tokenizer_definition()
    token_files.write_token_files(docs, f"{scratch}/tokens", definition, 2)
    assert ids(token_files.read_token_files(spark, f"{scratch}/tokens")) == ALL
    assert ids(token_counts.count_tokens(docs, definition)) == ALL
    index = LineIndex.create(spark, f"{scratch}/index", 10)
    index.insert(docs)
    cleaned = index.clean(docs)
    assert ids(cleaned) == ALL and {r.doc_id for r in cleaned.where("n_dropped > 0").collect()} == {2}
