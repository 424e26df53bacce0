"""The operators of this package as named queries over stored tables: ``(spark, tables_dir)``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm import (
    alignment,
    decontamination,
    language,
    licences,
    mixing,
    pseudonyms,
    quality,
    resampling,
    shards,
    simhash,
    token_counts,
    token_files,
)
from faregrid.llm.line_index import LineIndex
from faregrid.llm.words import read_definition
from faregrid.sources.tables import read_table
from faregrid.sources.workspace import materialize, new_run_dir

#: Words per shingle and differing bits of near-duplicate documents.
SHINGLE_WORDS, MAX_BITS = 3, 3
#: The id that ends each document in a token file, and the longest document that trains at once.
END_ID, TOKEN_LIMIT = 2, 2048
#: Passes over the smallest source when sources are mixed.
MAX_REPEATS = 2.0
#: Parts into which the corpus is cut for training.
SHARDS = 24


def tokenizer_definition(folder: str | None = None) -> str:
    """The word tokenizer of the folder, by default the one that TOKENIZER_DIR names."""
    return read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near duplicates."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_BITS)


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and digest what they hold."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_definition(), END_ID)
    return token_files.token_digests(token_files.read_token_files(spark, path))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the length limit."""
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_definition())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text, learnt from three quarters of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.fit_language_model(docs.where(~F.col("held_out")))
    return language.predict_language(docs.select("doc_id", "text", "held_out"), model).drop("text")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which documents are read so that sources have their target weights."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), max_repeats=MAX_REPEATS)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base figures of every document and the verdict of the quality rules."""
    return quality.judge(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the lines of all documents and digest each text without the lines that another one has first."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    index = LineIndex.create(spark, new_run_dir(spark, "line-index"), docs.count())
    index.insert(docs, parts=2)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def documents_with_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text with its personal data replaced by pseudonyms.

    The setting ``faregrid.pseudonymKey`` keeps pseudonyms equal from run to run; without it each run has a
    key of its own, which links values within the run only."""
    key = spark.conf.get("faregrid.pseudonymKey", None)
    return pseudonyms.pseudonymize_documents(read_table(spark, tables_dir, "documents"), key.encode() if key else secrets.token_bytes(32))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents, by line and licence family."""
    docs = read_table(spark, tables_dir, "documents")
    return licences.find_licences(docs, licences.fit_licence_model(docs))


def documents_in_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as shards, read them back and digest what they hold."""
    path = new_run_dir(spark, "shards")
    shards.write_shards(read_table(spark, tables_dir, "documents"), path, SHARDS)
    text = F.coalesce("text", F.lit(""))
    return shards.read_shards(spark, path).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document is like the benchmark, and a tenth of them drawn accordingly."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("n_words")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of one with word pieces stand against each other in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        definition, model = a.read(), b.read()
    return alignment_digests(read_table(spark, tables_dir, "documents"), definition, model)


def alignment_digests(docs: DataFrame, a_definition: str, b_model: bytes, most_sent: int = 500_000) -> DataFrame:
    """Sizes of the alignment of every document, how common its links are, and a digest of its groups, '' without tokens."""
    aligned = alignment.align_tokens(docs, a_definition, b_model)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    stored = materialize(aligned.select("doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links", F.size("links").cast("long").alias("n_groups")),
                         new_run_dir(docs.sparkSession, "aligned-tokens"))
    figures = alignment.with_link_figures(stored, alignment.vocabulary_size(b_model), most_sent)
    return figures.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
