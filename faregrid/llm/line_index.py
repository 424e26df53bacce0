"""Lines that several documents share, kept in an index that grows and shrinks with the documents.

The index has two parts, both cut into shards by the line's hash.  The exact part is a table with a row
for each line and document that holds it; counting its rows gives the reference count of a line.  The
other part is a cuckoo filter per shard and insertion with the lines that it added.  New documents ask
the filters first: a line that no filter knows is certainly new, so only the few others are looked up in
the exact table.  Deleting documents takes their rows out of the count.  Lines without holders leave the filter
that they were added to, which a table names, so no filter ever loses the mark of another line.  After that the index
is as if the documents had never been inserted.

A line counts by its text without white space at both ends and with A-Z in lower case, as a 128-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.cuckoo import CuckooFilter
from faregrid.llm.text import BLANKS
from faregrid.sources.workspace import materialize, new_run_dir

_KEY = ["shard", "high", "low"]
#: ``made`` is the step whose new lines the filter holds.
_FILTERS = "shard int, made int, filter binary"


def _line_key(line: bytes, least_chars: int) -> bytes | None:
    """The hash of a line, or None if it is too short to count."""
    line = line.strip(BLANKS).lower()
    return xxhash.xxh3_128_digest(line) if len(line) >= least_chars and len(line.decode()) >= least_chars else None


class LineIndex:
    """An index below ``path``; ``create`` makes an empty one.  Each insertion and deletion is a step
    whose filters are written last: a step that stopped part way does not count and can be run again."""

    def __init__(self, spark: SparkSession, path: str, shards: int, least_chars: int = 10):
        self.spark, self.path, self.shards, self.least_chars = spark, path, shards, least_chars

    @classmethod
    def create(cls, spark: SparkSession, path: str, documents: int, id_type: str = "bigint", least_chars: int = 10) -> LineIndex:
        """``documents``: about how many the index is to hold; a shard has the lines of some 20,000."""
        index = cls(spark, path, max(8, documents // 20_000), least_chars)
        keys = "shard int, high long, low long"
        for name, columns in (("lines", f"{keys}, doc_id {id_type}, change int"), ("shared", keys), ("added", keys)):
            spark.createDataFrame([], columns).write.parquet(f"{path}/{name}/step=0")
        index._mark().write.parquet(f"{path}/filters/step=0")
        return index

    def _mark(self) -> DataFrame:
        """A row that every step writes among its filters, also if there are none."""
        return self.spark.createDataFrame([(-1, 0, b"")], _FILTERS)

    def _read(self, name: str, up_to: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}").where(F.col("step") <= up_to)

    def _step(self) -> int:
        return self.spark.read.parquet(f"{self.path}/filters").agg(F.max("step")).first()[0]

    def _write(self, df: DataFrame, name: str, step: int) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self.path}/{name}/step={step}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}/step={step}")

    def _lines(self, docs: DataFrame, change: int) -> DataFrame:
        least, shards = self.least_chars, self.shards

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at, keys = [], []
                for row, text in enumerate(batch.column(1)):
                    found = {_line_key(line, least) for line in (text.as_py() or "").encode().split(b"\n")} - {None}
                    at += [row] * len(found)
                    keys += found
                halves = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
                yield pa.record_batch([pa.array((halves[:, 1] % shards).astype(np.int32)), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()),
                                       batch.column(0).take(pa.array(at, pa.int32())), pa.array(np.full(len(at), change, np.int32))], names=[*_KEY, "doc_id", "change"])

        id_type = docs.schema["doc_id"].dataType.simpleString()
        return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(run, f"shard int, high long, low long, doc_id {id_type}, change int")

    def _held(self, keys: DataFrame, step: int) -> DataFrame:
        """Those of ``keys`` that the exact table holds, with document and count."""
        rows = self._read("lines", step).join(keys.select(*_KEY), _KEY, "left_semi")
        # Dealt out by document too, so that the join before can split a line that very many documents hold.
        return rows.repartition(*_KEY, "doc_id").groupBy(*_KEY, "doc_id").agg(F.sum("change").alias("change")).where("change > 0")

    def insert(self, docs: DataFrame, parts: int = 1) -> None:
        """Add documents (doc_id, text) that the index does not hold yet.  Rows without doc_id are left out.

        With several ``parts``, each is a step of its own that asks the filters of those before it, so a large delivery
        needs less space at a time and a stop costs one part."""
        for part in range(parts):
            self._insert(docs if parts == 1 else docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == part))

    def _insert(self, docs: DataFrame) -> None:
        step = self._step()
        new = self._write(self._lines(docs, 1), "lines", step + 1)
        keys = new.groupBy(*_KEY).agg((F.min("doc_id") < F.max("doc_id")).alias("shared"))

        def ask(filters: pa.Table, lines: pa.Table) -> pa.Table:
            high, known = lines["high"].to_numpy().view(np.uint64), np.zeros(len(lines), bool)
            for f in filters["filter"]:
                known |= CuckooFilter.from_bytes(f.as_py()).contains(high)
            return lines.append_column("maybe_held", pa.array(known))

        filters = self._read("filters", step).where(F.col("step") == step).where("shard >= 0").select("shard", "made", "filter")
        asked = filters.groupBy("shard").cogroup(keys.groupBy("shard")).applyInArrow(ask, "shard int, high long, low long, shared boolean, maybe_held boolean")
        asked.write.mode("overwrite").parquet(f"{self.path}/asked/step={step + 1}")
        asked = self.spark.read.schema(asked.schema).parquet(f"{self.path}/asked/step={step + 1}")
        held = self._held(asked.where("maybe_held"), step).select(*_KEY).distinct()
        self._write(asked.where("shared").select(*_KEY).unionByName(held), "shared", step + 1)

        added = self._write(asked.join(held, _KEY, "left_anti").select(*_KEY), "added", step + 1)

        def fill(_: tuple, lines: pa.Table) -> pa.Table:
            made = CuckooFilter.of(lines["high"].to_numpy().view(np.uint64)).to_bytes()
            return pa.table({"shard": lines["shard"].slice(0, 1), "made": pa.array([step + 1], pa.int32()), "filter": pa.array([made], pa.binary())})

        filled = added.select("shard", "high").groupBy("shard").applyInArrow(fill, _FILTERS)
        self._write(filters.unionByName(filled).unionByName(self._mark()), "filters", step + 1)

    def delete(self, docs: DataFrame) -> None:
        """Take out documents, given as they were inserted."""
        step = self._step()
        gone = self._write(self._lines(docs, -1), "lines", step + 1)
        keys = gone.select(*_KEY).distinct()
        self._write(keys.limit(0), "shared", step + 1)
        self._write(keys.limit(0), "added", step + 1)
        free = keys.join(self._held(keys, step + 1), _KEY, "left_anti")
        # A line that left the index and came back is in the filter of its last insertion.
        free = self._read("added", step).join(free, _KEY, "left_semi").groupBy(*_KEY).agg(F.max("step").alias("made"))

        def empty(filters: pa.Table, lines: pa.Table) -> pa.Table:
            if not len(filters):
                return filters
            f = CuckooFilter.from_bytes(filters["filter"][0].as_py())
            f.remove(lines["high"].to_numpy().view(np.uint64))
            return pa.table({"shard": filters["shard"], "made": filters["made"], "filter": pa.array([f.to_bytes()], pa.binary())})

        filters = self._read("filters", step).where(F.col("step") == step).where("shard >= 0").select("shard", "made", "filter")
        kept = filters.groupBy("shard", "made").cogroup(free.select("shard", "made", "high").groupBy("shard", "made")).applyInArrow(empty, _FILTERS)
        self._write(kept.unionByName(self._mark()), "filters", step + 1)

    def repeated_lines(self) -> DataFrame:
        """(shard, high, low, doc_id) for each line that another document with a smaller doc_id holds."""
        step = self._step()
        # Both are written, so that the join can split a line that very many documents hold.
        work = new_run_dir(self.spark, "repeated-lines")
        held = self._held(self._read("shared", step), step).select(*_KEY, "doc_id")
        held = materialize(held, f"{work}/held")
        first = materialize(held.groupBy(*_KEY).agg(F.min("doc_id").alias("first_id")), f"{work}/first")
        return held.join(first, _KEY).where("doc_id > first_id").drop("first_id")

    def clean(self, docs: DataFrame) -> DataFrame:
        """(doc_id, text, n_lines, n_dropped): the documents without the lines that an indexed document with
        a smaller doc_id holds.  A null or empty text has one empty line.  Repeated rows come back
        repeated and cleaned alike; a row without doc_id keeps all its lines.  Other columns are ignored; an empty table
        gives an empty result, and an empty index leaves all lines."""
        least = self.least_chars
        drop = self.repeated_lines().groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("high", "low")).alias("_drop"))
        id_type = docs.schema["doc_id"].dataType.simpleString()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, n_lines, n_dropped = [], [], []
                for text, drop in zip(batch.column(1), batch.column(2)):
                    lines = (text.as_py() or "").encode().split(b"\n")
                    n_lines.append(len(lines))
                    if drop.is_valid:
                        pairs = np.stack([np.asarray(drop.values.field(k)) for k in (0, 1)], axis=1)
                        gone = set(pairs.astype("<i8").view("V16").ravel().tolist())
                        lines = [line for line in lines if _line_key(line, least) not in gone]
                    texts.append(b"\n".join(lines).decode())
                    n_dropped.append(n_lines[-1] - len(lines))
                yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                                      names=["doc_id", "text", "n_lines", "n_dropped"])

        joined = docs.select("doc_id", "text").join(drop, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "_drop")
        return joined.mapInArrow(run, f"doc_id {id_type}, text string, n_lines long, n_dropped long")
