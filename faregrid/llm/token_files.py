"""Token files: the token ids of all documents, in ascending order of doc_id, in few bytes.

The files are Parquet, written by Spark, so any store works and a lost task is simply run again.
Each row holds a block of consecutive documents.  Within a block, ids are replaced by their rank by
frequency, the commonest first, so that most take one byte.  A rank is stored in one to four bytes;
the lengths, two bits each, four to a byte, are kept apart as control bytes.  A reader looks the
control bytes up in a table and thus finds all ranks of a block at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregrid.llm.text import word_blocks
from faregrid.llm.words import word_ids

_BYTES = np.arange(4)
#: Lengths of the four ranks that each control byte describes.
_LENGTHS = (np.arange(256)[:, None] >> 2 * _BYTES & 3) + 1


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ids by rank, control bytes, data bytes) of unsigned 32-bit ids."""
    used, at = np.unique(ids, return_inverse=True) if ids.size and ids.max() > 1 << 22 else (None, ids)
    counts = np.bincount(at)
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), "<u4")
    rank_of[order] = np.arange(len(order))
    ranks = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    ranks[: len(ids)] = rank_of[at]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << (2 * _BYTES).astype(np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[_BYTES <= extra[:, None]]
    by_rank = order if used is None else used[order]
    return by_rank.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_ids(by_rank: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that ``encode_ids`` was given."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()
    ranks = np.zeros((len(lengths), 4), np.uint8)
    ranks[_BYTES < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(by_rank, "<u4")[ranks.view("<u4").ravel()[:n]]


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text", block_tokens: int = 1 << 19) -> None:
    """Tokenize every document, append ``end_id`` to each and write the ids below ``path``.

    ``definition`` is the text of a tokenizer file whose words end at white space.  A null text counts
    as empty.  Repeated ids of documents stay, side by side; null ids come first; other columns are
    ignored; an empty table gives files without rows."""
    end = int(end_id).to_bytes(4, "little")
    id_type = docs.select(F.array(F.col(id_column)).alias("doc_ids")).schema["doc_ids"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, block, start = word_ids(definition), TaskContext.get().partitionId(), 0, 0
        doc_ids, sizes, packed, waiting, kind = [], [], [], 0, pa.int64()

        def flush() -> pa.RecordBatch:
            by_rank, control, data = encode_ids(np.frombuffer(b"".join(packed), "<u4"))
            row = [[part], [start], [doc_ids], [sizes], [by_rank], [control], [data]]
            types = [pa.int32(), pa.int64(), pa.list_(kind), pa.list_(pa.int64()), *[pa.binary()] * 3]
            return pa.record_batch([pa.array(v, t) for v, t in zip(row, types)],
                                   names=["part", "start", "doc_ids", "sizes", "by_rank", "control", "data"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                before = len(packed)
                for words in word_blocks((text.as_py() or "").encode()):
                    packed.append(b"".join(map(ids_of.__getitem__, words)))
                packed.append(end)
                doc_ids.append(doc_id.as_py())
                sizes.append(sum(map(len, packed[before:])) // 4)
                waiting += sizes[-1]
                if waiting >= block_tokens:
                    yield flush()
                    start += waiting
                    doc_ids, sizes, packed, waiting = [], [], [], 0
        if sizes:
            yield flush()

    ordered = docs.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column)
    blocks = ordered.mapInArrow(run, f"part int, start long, doc_ids {id_type}, sizes array<long>, by_rank binary, control binary, data binary")
    blocks.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files below ``path``: the number of ids before
    it over all documents, and its ids as little-endian unsigned 32-bit integers."""
    blocks = spark.read.parquet(path)
    # One row for each written part, whatever the number of documents.
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = blocks.join(F.broadcast(parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))), "part")
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                start, doc_ids, sizes, by_rank, control, data = (batch.column(c)[k] for c in range(6))
                ends = np.cumsum(np.array(sizes.values))
                ids = decode_ids(by_rank.as_py(), control.as_py(), data.as_py(), int(ends[-1])).tobytes()
                starts = np.r_[0, ends[:-1]]
                yield pa.record_batch([doc_ids.values, pa.array(starts + start.as_py()),
                                       pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                                      names=["doc_id", "start", "ids"])

    return placed.select((F.col("start") + F.col("before")).alias("start"), "doc_ids", "sizes", "by_rank", "control", "data").mapInArrow(
        run, f"doc_id {id_type}, start long, ids binary")


def token_digests(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of what ``read_token_files`` returns."""
    return tokens.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
