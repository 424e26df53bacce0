"""Token counts per document without tokenizing any document.

A document's count is the sum over its distinct words of frequency times pieces.  Common words, found
in a sample, are counted beforehand and looked up where the document is read.  All other words travel
to one place per word, are counted there once, and the products travel back to their documents.
The sample only decides which way a word takes; either way gives the exact count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.text import word_blocks
from faregrid.llm.words import word_ids


def _name(word: bytes) -> bytes:
    """What a word goes by in the dictionary of common words: itself or, if it is long, its 128-bit hash."""
    return word if len(word) <= 64 else xxhash.xxh3_128_digest(word)


def _pieces(words: list[bytes], definition: str) -> list[int]:
    ids_of = word_ids(definition)
    return [len(ids_of[w]) // 4 for w in words]


def common_words(texts: DataFrame, definition: str, sample_docs: int, most: int = 500_000) -> dict[bytes, int]:
    """Pieces of the words that occur three times or more in about ``sample_docs`` texts.  The dictionary has
    a fixed limit: the ``most`` frequent words, none of which takes more than 64 bytes."""
    share = min(1.0, sample_docs / max(1, texts.count()))
    column = texts.columns[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch.column(0):
                for words in word_blocks((text.as_py() or "").encode()):
                    counts.update(words)
            yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            yield pa.record_batch([pa.array(map(_name, words), pa.binary()), pa.array(_pieces(words, definition), pa.int32())], names=["word", "pieces"])

    drawn = texts.where(F.pmod(F.xxhash64(column), F.lit(1_000_000)) < int(share * 1_000_000)) if share < 1 else texts
    words = drawn.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n >= 3")
    found = words.orderBy(F.desc("n")).limit(most).select("word").mapInArrow(count, "word binary, pieces int").toArrow()
    return dict(zip(found["word"].to_pylist(), found["pieces"].to_pylist()))


def count_tokens(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text", sample_docs: int = 16_000) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) per input row, for a tokenizer whose words end at white space.

    A null text counts as empty.  Rows that share a doc_id (or have none) are counted each by itself.  Rows
    are told apart by doc_id and a hash of the text; equal rows are counted together and returned as often as they
    came, so a repeated task cannot mix rows up as it could with row numbers.  Other columns are ignored; an empty table gives an empty result."""
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(common_words(docs.select(text_column), definition, sample_docs))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document a row without word, which holds its bytes and the tokens of common words, and a
        row for each other word with its frequency."""
        pieces = common.value
        for whole in batches:
            for batch in (whole.slice(at, 500) for at in range(0, whole.num_rows, 500)):
                at, words, ns, sizes, hashes = [], [], [], [], []
                for row, text in enumerate(batch.column(1)):
                    data, known = (text.as_py() or "").encode(), 0
                    hashes.append(xxhash.xxh3_64_intdigest(data) - (1 << 63))
                    for block in word_blocks(data):
                        for word, n in Counter(block).items():
                            if (count := pieces.get(_name(word))) is None:
                                at.append(row), words.append(word), ns.append(n), sizes.append(0)
                            else:
                                known += n * count
                    at.append(row), words.append(None), ns.append(known), sizes.append(len(data))
                rows = pa.array(at, pa.int32())
                yield pa.record_batch([batch.column(0).take(rows), pa.array(words, pa.binary()), pa.array(ns, pa.int64()), pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64()).take(rows)],
                                      names=["doc_id", "word", "n", "n_bytes", "text_hash"])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(1).dictionary_encode()
            count = pa.array(_pieces(words.dictionary.to_pylist(), definition), pa.int64()).take(words.indices)
            tokens = pc.multiply(batch.column(2), pc.fill_null(count, 1))
            whole = pc.cast(pc.is_null(batch.column(1)), pa.int64())  # one row without word for each input row
            yield pa.record_batch([batch.column(0), tokens, batch.column(3), batch.column(4), whole], names=["doc_id", "n_tokens", "n_bytes", "text_hash", "copies"])

    id_type = docs.schema[id_column].dataType.simpleString()
    spread = F.coalesce(F.when(F.col("word").isNotNull(), F.xxhash64("word")), F.xxhash64("doc_id", "n"))
    rows = docs.select(id_column, text_column).mapInArrow(frequencies, f"doc_id {id_type}, word binary, n long, n_bytes long, text_hash long")
    counted = rows.repartition(spread).mapInArrow(products, f"doc_id {id_type}, n_tokens long, n_bytes long, text_hash long, copies long")
    sums = counted.groupBy("doc_id", "text_hash").agg(*(F.sum(c).alias(c) for c in ("n_bytes", "n_tokens", "copies")))
    each = [F.expr(f"{c} div copies").alias(c) for c in ("n_bytes", "n_tokens")]
    return sums.select("doc_id", *each, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")
