"""Draw the documents of a corpus that are most like a target corpus.

Words, or runs of words, are hashed into a fixed number of buckets.  Each bucket has a gain: how much more often it
occurs in the target than in the corpus, on a log scale.  The gains fit into one array that all tasks get, and a document's
weight is the sum of its words' gains.  A keyed random number is added to each weight, so that taking the highest scores is
a draw without replacement in proportion to the exponentials of the weights.

The lowest score that is still drawn is found without sorting the corpus.  Each partition names the median of the
scores that are left in it; the median of these medians, weighted by how many are left, has a fixed share of all of them on
either side, so every pass discards at least that share.  Only the drawn documents are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from faregrid.llm.text import word_blocks
from faregrid.sources.workspace import materialize, new_run_dir

_MOST_KNOWN = 300_000
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class Buckets(dict):
    """Maps a run of words to its bucket and keeps those of short ones."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, run: bytes) -> int:
        bucket = zlib.crc32(run) % self.buckets
        if len(run) <= 40:
            if len(self) >= _MOST_KNOWN:
                self.clear()
            self[run] = bucket
        return bucket

    def of_text(self, text: str | None, longest_run: int) -> tuple[int, np.ndarray]:
        """The number of words, and the bucket of each run of one to ``longest_run`` words, repeats included.  Words are of
        ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z."""
        found, last, size = [], [], 0
        for words in word_blocks((text or "").encode().translate(_LOWER)):
            size += len(words)
            found += map(self.__getitem__, words)
            for n in range(2, longest_run + 1):
                before = (last + words)[-len(words) - n + 1 :]
                found += (self[b" ".join(before[i : i + n])] for i in range(len(before) - n + 1))
            last = (last + words)[-longest_run:]
        return size, np.array(found, np.int64)


@lru_cache(maxsize=2)
def _known_buckets(buckets: int) -> Buckets:
    """The dictionary that all tasks of one Python worker share."""
    return Buckets(buckets)


def bucket_counts(texts: DataFrame, buckets: int, longest_run: int, text_column: str = "text") -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, known = np.zeros(buckets, np.int64), _known_buckets(buckets)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(known.of_text(text.as_py(), longest_run)[1], minlength=buckets)
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select(text_column).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share of the target to that of the corpus, in thousandths, rounded down."""
    size = len(corpus)
    all_corpus, all_target = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, longest_run: int = 1, seed: int = 2024) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) per row of ``docs``: the sum of the gains of its runs of words, and this
    sum with a random number from the extreme value distribution that follows from seed and doc_id."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(gains)

    def luck(doc_id) -> int:
        draw = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain, known = sent.value, _known_buckets(len(sent.value))
        for batch in batches:
            words, sizes, sums = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for row, text in enumerate(batch.column(1)):
                words[row], found = known.of_text(text.as_py(), longest_run)
                sizes[row], sums[row] = len(found), gain[found].sum()
            scores = sums + np.array([luck(i) for i in batch.column(0).to_pylist()], np.int64)
            yield pa.record_batch([batch.column(0), *map(pa.array, (words, sizes, sums, scores))], names=["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_words long, n_features long, weight long, score long")


class _Key:
    """A place in the order of rows: by score, the highest first, then by doc_id, rows without one last."""

    def __init__(self, score: int, doc_id):
        self.score, self.doc_id = score, doc_id

    def sorts(self) -> tuple:
        return -self.score, self.doc_id is None, self.doc_id

    @property
    def here(self) -> Column:
        return (F.col("score") == self.score) & F.col("doc_id").eqNullSafe(F.lit(self.doc_id))

    @property
    def before(self) -> Column:
        earlier = F.col("doc_id").isNotNull() if self.doc_id is None else F.coalesce(F.col("doc_id") < F.lit(self.doc_id), F.lit(False))
        return (F.col("score") > self.score) | ((F.col("score") == self.score) & earlier)


def _medians(rows: DataFrame) -> list[tuple[int, int, _Key]]:
    """(side, number of rows, median) for each partition and value of ``side``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = pa.Table.from_batches(batches, arrow_schema)
        for side in pc.unique(left["side"]).to_pylist():
            part = left.filter(pc.equal(left["side"], side))
            scores, middle = part["score"].to_numpy(), (len(part) - 1) // 2
            score = -np.partition(-scores, middle)[middle]
            ties = part["doc_id"].filter(pa.array(scores == score))
            doc_id = ties.take(pc.sort_indices(ties).slice(middle - int((scores > score).sum()), 1)).combine_chunks()
            yield pa.record_batch([pa.array([side], pa.int32()), pa.array([len(part)], pa.int64()), pa.array([score], pa.int64()), doc_id], names=["side", "n", "score", "doc_id"])

    arrow_schema = to_arrow_schema(rows.schema)
    found = rows.mapInArrow(run, f"side int, n long, score long, doc_id {rows.schema['doc_id'].dataType.simpleString()}").collect()
    return [(r.side, r.n, _Key(r.score, r.doc_id)) for r in found]


def nth_key(rows: DataFrame, n: int) -> _Key:
    """The place of the ``n``-th row of (doc_id, score), which must have as many rows, be stored and hold no null score.

    Each pass compares what is left with one row, the pivot, and finds the medians for the next pivot on both sides."""
    left, pivot, size, spark = rows.select("doc_id", "score"), None, None, rows.sparkSession
    while True:
        side = F.lit(2) if pivot is None else F.when(pivot.before, 0).when(pivot.here, 1).otherwise(2)
        medians = _medians(left.select("doc_id", "score", side.alias("side")))
        count = [sum(m for s, m, _ in medians if s == k) for k in range(3)]
        if count[0] < n <= count[0] + count[1]:
            return pivot
        k = 0 if n <= count[0] else 2
        if pivot is not None:
            left = left.where(pivot.before if k == 0 else ~(pivot.before | pivot.here))
        n -= 0 if k == 0 else count[0] + count[1]
        size = size or sum(count)
        if count[k] < size // 8:  # few are left of what is read
            left, size = materialize(left, new_run_dir(spark, "selection")), count[k]
        ordered, passed = sorted(((key, m) for s, m, key in medians if s == k), key=lambda x: x[0].sorts()), 0
        for pivot, m in ordered:
            passed += m
            if 2 * passed >= count[k]:
                break


def draw_highest(scored: DataFrame, percent: int, least_words: int = 0) -> DataFrame:
    """``scored``, which must be stored, with ``rank``: 1, 2, 3... for the ``percent`` of the rows with ``least_words`` or more
    that have the highest scores, the first for the highest, and null for all others.  Of equal scores the smaller doc_id
    comes first."""
    allowed = F.col("n_words") >= least_words
    size = percent * scored.where(allowed).count() // 100
    if not size:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    last = nth_key(scored.where(allowed), size)
    drawn = allowed & (last.before | last.here)
    part, place = F.spark_partition_id(), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ordered = scored.where(drawn).orderBy(F.desc("score"), F.asc_nulls_last("doc_id")).select("*", part.alias("_part"), place.alias("_place"))
    ordered = materialize(ordered, new_run_dir(scored.sparkSession, "drawn"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    rank = F.col("_start") + F.col("_place") + 1
    # Rows that repeat the last one drawn may be one too many.
    ranked = ordered.join(starts, "_part").select(*scored.columns, F.when(rank <= size, rank).alias("rank"))
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000, longest_run: int = 1, seed: int = 2024) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) per row of ``docs``: how much it is like the texts of ``target``, and
    its rank if it is drawn.

    A null text has no words and weight 0.  Rows that share a doc_id or have none are scored each by itself; other columns
    are ignored; an empty table gives an empty result."""
    gains = bucket_gains(bucket_counts(docs, buckets, longest_run), bucket_counts(target, buckets, longest_run))
    scored = materialize(score_documents(docs, gains, longest_run, seed), new_run_dir(docs.sparkSession, "scores"))
    return draw_highest(scored, percent, least_words)
