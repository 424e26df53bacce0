"""Near-duplicate documents by SimHash.

Every document gets a 64-bit fingerprint of its word shingles; documents whose fingerprints differ
in at most ``max_bits`` bits are linked, and linked documents form groups.

Candidates come from a range join over bit counts.  A fingerprint is cut into short segments, and
the number of set bits of every segment makes a point in a grid.  One differing bit moves the point
by one step at most, so the Manhattan distance of two points never exceeds the number of differing
bits.  The segments are dealt to ``max_bits // 2 + 1`` parts; if two fingerprints are close enough,
their points are at most one step apart in one of the parts, and then they lie on a common
axis-parallel grid line of that part.  So each distinct fingerprint is filed under all its grid
lines, fingerprints on one line are compared by Manhattan distance, and what passes is verified on
the exact bits.

Equal fingerprints are compared once, whatever the number of copies.  A crowded grid line is cut
into blocks and each pair of blocks is a group of its own; from a crowded group only the links that
hold it together are emitted, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.llm.columns import own_columns
from faregrid.llm.text import word_blocks
from faregrid.operators.components import connected_components
from faregrid.sources.workspace import materialize, new_run_dir

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256
#: Fingerprints of a group that are compared pairwise at once; larger groups are searched link by link.
_SMALL_GROUP = 32


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text: per bit, whether more than half of the shingle hashes have it set.
    A text of fewer words has one shingle; a text without words has the fingerprint 0."""
    ones, total, tail = np.zeros((8, 8), np.int64), 0, []
    for words in word_blocks((text or "").encode().lower()):
        words = tail + words
        if len(words) >= shingle_words:
            grams = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
            hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), ">u8", len(words) - shingle_words + 1)
            counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(), minlength=2048)
            ones += counts.reshape(8, 256) @ _BITS_OF_BYTE
            total += len(hashes)
        tail = words[len(words) - shingle_words + 1:] if len(words) >= shingle_words else words
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(tail), 42) if tail else 0
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, fp): one row per input row; ``fp`` holds the 64 bits as a signed long."""
    schema = docs.select(F.col(id_column).alias("doc_id"), F.lit(0).cast("long").alias("fp"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(fps.view(np.int64))], names=["doc_id", "fp"])

    return docs.select(id_column, text_column).mapInArrow(run, schema.schema)


def _segment_counts(fps: np.ndarray, segment_bits: int) -> np.ndarray:
    bits = np.unpackbits(fps.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.add.reduceat(bits, np.arange(0, 64, segment_bits), axis=1)


def _grid_lines(fps: np.ndarray, max_bits: int, segment_bits: int) -> np.ndarray:
    """The keys of all grid lines through each fingerprint's point, one row per fingerprint."""
    counts = _segment_counts(fps, segment_bits).astype(np.uint64)
    lines = []
    for part, axes in enumerate(np.array_split(np.arange(counts.shape[1]), max_bits // 2 + 1)):
        weights = np.array([xxhash.xxh64_intdigest(bytes([part, int(i)])) | 1 for i in axes], np.uint64)
        terms = counts[:, axes] * weights  # wraps: a sum of odd multiples tells points apart almost surely
        lines.append(terms.sum(axis=1, dtype=np.uint64)[:, None] - terms + np.array(
            [xxhash.xxh64_intdigest(bytes([part, int(i), 1])) for i in axes], np.uint64))
    return np.concatenate(lines, axis=1)


def _close(a: np.ndarray, b: np.ndarray, counts_a: np.ndarray, counts_b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs differ in at most ``max_bits`` bits: Manhattan distance first, exact bits after."""
    near = np.abs(counts_a.astype(np.int8) - counts_b.astype(np.int8)).sum(axis=-1) <= max_bits
    near[near] = np.bitwise_count(a ^ b[near] if a.ndim == 0 else a[near] ^ b[near]) <= max_bits
    return near


def _links_in_crowd(fps: np.ndarray, max_bits: int, segment_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Enough links to connect whatever is connected in one group: each fingerprint that has been
    reached looks for those not reached yet, which are few in a dense group."""
    fps = np.unique(fps)
    counts = _segment_counts(fps, segment_bits)
    left, found_a, found_b, queue = np.arange(len(fps)), [], [], []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        at = queue.pop()
        near = _close(fps[at], fps[left], counts[at], counts[left], max_bits)
        reached = left[near]
        if len(reached):
            found_a.append(np.full(len(reached), fps[at]))
            found_b.append(fps[reached])
            queue.extend(reached)
            left = left[~near]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *found_a]), np.concatenate([none, *found_b])


def _links(keys: np.ndarray, fps: np.ndarray, max_bits: int, segment_bits: int) -> pa.RecordBatch:
    """Links within the groups of equal keys; rows are sorted by key."""
    counts = _segment_counts(fps, segment_bits)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    small = np.repeat(sizes <= _SMALL_GROUP, sizes)
    none = np.zeros(0, np.uint64)
    a, b = [none], [none]
    for step in range(1, min(_SMALL_GROUP, int(sizes.max(initial=0)))):
        i = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        i = i[_close(fps[i], fps[i + step], counts[i], counts[i + step], max_bits)]
        a.append(fps[i])
        b.append(fps[i + step])
    for k in np.flatnonzero(sizes > _SMALL_GROUP):
        x, y = _links_in_crowd(fps[starts[k]:starts[k] + sizes[k]], max_bits, segment_bits)
        a.append(x)
        b.append(y)
    pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)], axis=1), axis=0).view(np.int64)
    return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _block_pairs(mine: Column, blocks: Column) -> Column:
    """The pairs that block ``mine`` forms with each of the blocks, the smaller number first."""
    return F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(F.least(mine, k).alias("smaller"), F.greatest(mine, k).alias("larger")))


def near_links(distinct_fps: DataFrame, max_bits: int, segment_bits: int = 2, block: int = 4096) -> DataFrame:
    """Links (a, b) between different fingerprints of the column ``fp`` (no value twice) that differ
    in at most ``max_bits`` bits: all that are needed to connect what is connected."""
    spark = distinct_fps.sparkSession

    def file_under_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                fps = batch.column(0).slice(at, 4096).to_numpy(zero_copy_only=False)
                lines = _grid_lines(fps.view(np.uint64), max_bits, segment_bits)
                yield pa.record_batch([pa.array(lines.view(np.int64).ravel()), pa.array(np.repeat(fps, lines.shape[1]))], names=["line", "fp"])

    filed = distinct_fps.select("fp").mapInArrow(file_under_lines, "line long, fp long")
    crowded = filed.groupBy("line").count().where(F.col("count") > block)
    crowded = materialize(crowded.select("line", F.ceil(F.col("count") / block).cast("int").alias("blocks")), new_run_dir(spark, "crowded-lines"))
    mine = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    spread = filed.join(crowded, "line", "left").withColumn("mine", F.coalesce(mine, F.lit(0))).select(
        "line", "fp",
        F.explode(_block_pairs(F.col("mine"), F.coalesce(F.col("blocks"), F.lit(1)))).alias("blocks"),
    ).select(F.xxhash64("line", "blocks").alias("group"), "fp")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:  # sorted by group; the last group may go on in the next batch
            keys = np.r_[keys, batch.column(0).to_numpy(zero_copy_only=False)]
            fps = np.r_[fps, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)]
            end = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if end:
                yield _links(keys[:end], fps[:end], max_bits, segment_bits)
                keys, fps = keys[end:], fps[end:]
        if len(keys):
            yield _links(keys, fps, max_bits, segment_bits)

    return spread.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) per input row: ``fingerprint`` as 16 hex digits and the
    smallest doc_id among all documents that can be reached over near-duplicate links.

    Null texts and texts without words share the fingerprint 0 and are linked like any other.
    Repeated rows come back repeated.  A null doc_id names no group; a group of only such rows has a
    null ``component_id``.  Other columns are ignored; an empty table gives an empty result."""
    work = new_run_dir(docs.sparkSession, "simhash")
    fps = materialize(fingerprints(docs, shingle_words, id_column, text_column), f"{work}/fingerprints")
    distinct = materialize(fps.groupBy("fp").agg(F.min("doc_id").alias("first_id")), f"{work}/distinct")
    parts = connected_components(near_links(distinct, max_bits), "a", "b", f"{work}/components")
    named = distinct.join(parts, F.col("fp") == F.col("node"), "left").select("fp", "first_id", F.coalesce("component", "fp").alias("root"))
    named = materialize(named, f"{work}/roots")
    smallest = materialize(named.groupBy("root").agg(F.min("first_id").alias("component_id")), f"{work}/smallest")
    labels = materialize(named.join(smallest, "root").select("fp", "component_id"), f"{work}/labels")
    return fps.join(labels, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The documents with the smallest doc_id of each near-duplicate group, with all their columns.
    Rows that share a doc_id stay or go together; rows without one stay."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    return docs.join(groups.where("doc_id > component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(own_columns(docs))
