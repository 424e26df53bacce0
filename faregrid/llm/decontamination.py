"""Documents that contain benchmark items, also with their parts in another order.

Documents and items are compared by greedy string tiling.  Windows of ``least_match`` words are hashed in
one run over the text (Karp-Rabin), and windows that an item shares are the seeds of matches.  Then the
longest match is marked again and again, as long as it overlaps no marked word on either side.  If the
marked tiles cover enough of an item's words, the document contains it, whatever their order.

Every document is compared with all items.  The items are sent to the tasks in blocks of limited size, one after
another, so a larger benchmark means more passes, not more memory.
"""

from __future__ import annotations

import heapq
import re
import string
import unicodedata
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from faregrid.llm.columns import free_name
from faregrid.llm.text import word_blocks
from faregrid.sources.workspace import materialize, new_run_dir

#: Words of benchmark text in a block that is sent to the tasks.
BLOCK_WORDS = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_ASCII_MARKS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
#: Punctuation marks, symbols and blanks beyond ASCII.  From U+10000 to U+1FFFF, where a long list would be slow to
#: search, any character is found and looked up; there are no marks after that.
_MARKS = re.compile("[" + "".join(c for c in map(chr, range(0x80, 0x10000)) if unicodedata.category(c)[0] in "PSZ") + "\U00010000-\U0001ffff]")


def _plain(text: str) -> bytes:
    """The text without case and punctuation; case folding also makes "Straße" and "STRASSE" equal."""
    text = text.casefold()
    if not text.isascii():
        text = _MARKS.sub(lambda m: " " if unicodedata.category(m[0])[0] in "PSZ" else m[0], text)
    return text.encode().translate(_ASCII_MARKS)


def _window_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros(max(0, len(ids) - width + 1), np.uint64)
    for k in range(width):
        out = out * _BASE + ids[k : k + len(out)]
    return out


class Items:
    """A block of benchmark items, ready to be searched for."""

    def __init__(self, texts: list[str], least_match: int, least_coverage: float):
        self.width, self.least = least_match, least_coverage
        self.ids: dict[bytes, int] = {}
        words = [[self.ids.setdefault(w, len(self.ids) + 1) for b in word_blocks(_plain(t)) for w in b] for t in texts]
        self.sizes = np.array([len(w) for w in words], int)
        self.starts = np.cumsum(self.sizes) - self.sizes
        flat = np.array([i for w in words for i in w], np.uint64)
        owner = np.repeat(np.arange(len(words)), self.sizes)
        hashes = _window_hashes(flat, least_match)
        inside = np.flatnonzero(owner[: len(hashes)] == owner[least_match - 1 :]) if len(hashes) else np.zeros(0, int)
        order = inside[np.argsort(hashes[inside], kind="stable")]
        self.hashes, self.places, self.owner = hashes[order], order, owner

    def search(self, text: str) -> list[tuple[int, float, int]]:
        """(item, coverage, tiles) of the items that the text contains."""
        get = self.ids.get
        ids = np.array([get(w, 0) for b in word_blocks(_plain(text)) for w in b], np.uint64)
        known = np.flatnonzero(np.convolve(ids > 0, np.ones(self.width, int), "valid") == self.width) if len(ids) >= self.width else ids[:0]
        if not len(known) or not len(self.hashes):
            return []
        hashes = _window_hashes(ids, self.width)[known]
        low, high = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        if not (high > low).any():
            return []
        # Seeds can cover an item well enough only if enough of its windows are found at all.
        seen = np.zeros(len(self.hashes) + 1, int)
        np.add.at(seen, low, 1)
        np.add.at(seen, high, -1)
        covered = np.zeros(len(self.owner), bool)
        for k in range(self.width):
            covered[self.places[np.cumsum(seen[:-1]) > 0] + k] = True
        hits = np.bincount(self.owner[covered], minlength=len(self.sizes))
        found = []
        for item in np.flatnonzero((hits > 0) & (hits >= self.least * self.sizes)):
            coverage, tiles = self._tile(int(item), known, low, high)
            if coverage >= self.least:
                found.append((int(item), coverage, tiles))
        return found

    def _tile(self, item: int, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[float, int]:
        start, size = self.starts[item], int(self.sizes[item])
        matches = []  # longest first: (-length, place in the item, place in the text)
        open_: dict[int, list[int]] = {}
        for place, a, b in zip(at.tolist(), low.tolist(), high.tolist()):
            for p in self.places[a:b]:
                if self.owner[p] != item:
                    continue
                p = int(p - start)
                run = open_.get(place - p)
                if run and run[1] + run[0] - self.width + 1 == p:
                    run[0] += 1
                else:
                    open_[place - p] = run = [self.width, p, place]
                    matches.append(run)
        heap = [(-n, p, t) for n, p, t in matches]
        heapq.heapify(heap)
        in_item, in_text, tiles = np.zeros(size, bool), set(), 0
        while heap and not in_item.all():
            n, p, t = heapq.heappop(heap)
            free = [k for k in range(-n) if not in_item[p + k] and t + k not in in_text]
            if len(free) == -n:
                in_item[p : p - n] = True
                in_text.update(range(t, t - n))
                tiles += 1
                continue
            for part in np.split(np.array(free, int), np.flatnonzero(np.diff(free) > 1) + 1) if free else ():
                if len(part) >= self.width:
                    heapq.heappush(heap, (-len(part), p + int(part[0]), t + int(part[0])))
        return float(in_item.mean()), tiles


def _leaks_in(text: Column, sent: Broadcast, id_type: str, least_match: int, least_coverage: float) -> Column:
    """An array of (item_id, coverage, tiles): the items of a block that each text contains, empty if it is null."""
    leaks = DataType.fromDDL(f"array<struct<item_id: {id_type}, coverage: double, tiles: int>>")
    arrow_type = to_arrow_type(leaks)

    @F.arrow_udf(leaks)
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_width: dict[int, list] = {}  # an item shorter than the least match is a match of its own length
        for item, text in sent.value:
            by_width.setdefault(min(least_match, sum(map(len, word_blocks(_plain(text))))), []).append((item, text))
        blocks = [([i for i, _ in rows], Items([t for _, t in rows], width, least_coverage)) for width, rows in by_width.items() if width]
        for column in texts:
            found = [[(names[i], c, n) for names, items in blocks for i, c, n in items.search(t.as_py() or "")] for t in column]
            yield pa.array([[{"item_id": i, "coverage": c, "tiles": n} for i, c, n in row] for row in found], arrow_type)

    return search(text)


def _search(texts: DataFrame, benchmark: DataFrame, least_match: int, least_coverage: float) -> DataFrame:
    """``texts``, a key and a text, without the text but with ``leaks``, rows without leaks left out.

    There is one pass over the texts for each block of items.  With several blocks, what a pass finds is written before the
    next one begins, so no more than one block is ever in memory."""
    spark, (key, text) = texts.sparkSession, texts.columns
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    words = items.agg(F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("n")).first().n or 0
    blocks, id_type = max(1, -(-words // BLOCK_WORDS)), benchmark.schema["item_id"].dataType.simpleString()
    work, found = new_run_dir(spark, "leaks"), []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(sorted(map(tuple, rows), key=str))
        leaks = texts.select(key, _leaks_in(F.col(text), sent, id_type, least_match, least_coverage).alias("leaks")).where(F.size("leaks") > 0)
        if blocks > 1:
            leaks = materialize(leaks, f"{work}/block-{block}")
            sent.destroy()
        found.append(leaks)
    return reduce(DataFrame.unionAll, found)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_match: int = 5, least_coverage: float = 0.8) -> DataFrame:
    """(doc_id, item_id, coverage, tiles) for each document and benchmark item that it contains.

    Words are compared without punctuation and without case, in any script.  An item of fewer than ``least_match`` words must
    occur as a whole; one that is null or has no word is never found.  A null text contains nothing.  Repeated
    documents give repeated rows, repeated items count once; other columns are ignored; without documents or items there
    are no rows."""
    leaks = _search(docs.select("doc_id", "text"), benchmark, least_match, least_coverage)
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def drop_leaking(docs: DataFrame, benchmark: DataFrame, least_match: int = 5, least_coverage: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, as they are; see ``find_leaks``.  Leaks follow from the text alone, so
    documents are left out by a digest of theirs."""
    digest = F.md5(F.col("text").cast("binary"))
    leaking = _search(docs.select(digest.alias("digest"), "text"), benchmark, least_match, least_coverage).select("digest").distinct()
    leaking = materialize(leaking, new_run_dir(docs.sparkSession, "leaking-texts")).withColumnRenamed("digest", own := free_name(docs, "digest"))
    return docs.join(leaking, digest == F.col(own), "left_anti")
