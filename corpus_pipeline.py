"""From raw documents to a token file, in five stages.

Each stage is a function ``(spark, docs, tables_dir)``.  Its result is written as Parquet and read again as
the documents of the next stage, so a failure costs one stage at most.  All stages but the last return
documents with their columns as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid.llm import decontamination, language, mixing, simhash, token_files
from faregrid.llm.queries import END_ID, MAX_BITS, MAX_REPEATS, SHINGLE_WORDS, tokenizer_definition
from faregrid.sources.tables import read_table
from faregrid.sources.workspace import materialize, new_run_dir


def keep_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in which no language is recognised: null texts, texts without letters, and those in which the
    network gives no language even a third."""
    return language.drop_unknown_language(docs, language.fit_language_model(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return decontamination.drop_leaking(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target weights."""
    return mixing.repeat_documents(docs, max_repeats=MAX_REPEATS)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files and return what they hold: (doc_id, start, n_tokens, ids_crc32)."""
    path = new_run_dir(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, tokenizer_definition(), END_ID)
    return token_files.token_digests(token_files.read_token_files(spark, path))


STAGES = [
    ("language", keep_known_language),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's result."""
    docs, work = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"{work}/stage-{number}")
    return docs
