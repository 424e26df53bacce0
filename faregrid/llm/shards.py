"""Write documents as shards that each hold every source in its share of the corpus.

The documents of a source are shuffled by a seeded hash and ranked.  A document's place in the corpus is its rank as a
fraction of its source's size, so in the order of places all sources run side by side from start to end.  Cut into
equal parts, that order gives shards with numbers of documents that differ by one at most, and in which each source
has its share.  A source's first place is moved by a hash, so that many small sources do not meet in the middle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregrid.sources.workspace import materialize, new_run_dir

_SOURCE = ["_source", "_range"]


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 2024) -> None:
    """Write (doc_id, source, text, slot) below ``path``, in a folder for each ``shard`` from 0 on; ``slot`` numbers a
    shard's documents from 0 on, and files hold them in that order.

    A null source counts as ''.  Repeated rows are placed each by itself; a null text stays null; other columns are left
    out; an empty table gives no shards.  The same rows, seed and number of shards give the same shards."""
    total = docs.count()
    ranges = max(1, math.isqrt(total))  # so many for each source that none of them is large
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = docs.select("doc_id", "source", "text", F.coalesce("source", F.lit("")).alias("_source"), draw.alias("_draw"))
    rows = rows.withColumn("_range", F.pmod(F.shiftrightunsigned("_draw", 33), F.lit(ranges)))
    of_source = Window.partitionBy("_source")
    earlier = of_source.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*_SOURCE).agg(F.count(F.lit(1)).alias("_n")).select(
        *_SOURCE, "_n", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(of_source).alias("_of"),
        (F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 20)) / (1 << 20)).alias("_first"))
    sizes = materialize(sizes, new_run_dir(docs.sparkSession, "shard-sources"))

    # Files have a stretch of places each, and each shard has as many files as any other.
    files = shards * math.ceil(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) / shards)
    file = F.least(F.floor(F.col("_at") * files), F.lit(files - 1)).cast("int")
    place = lambda rank: ((rank + F.col("_first")) / F.col("_of")).alias("_at")
    ranks = F.explode(F.sequence(F.col("_before"), F.col("_before") + F.col("_n") - 1))
    in_files = sizes.select("_first", "_of", ranks.alias("_rank")).select(place(F.col("_rank"))).groupBy(file.alias("_file")).count()
    starts = in_files.select("_file", F.coalesce(F.sum("count").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))

    rank = F.col("_before") + F.row_number().over(Window.partitionBy(*_SOURCE).orderBy("_draw", "doc_id")) - 1
    placed = rows.join(sizes, _SOURCE).select("doc_id", "source", "text", "_source", "_draw", place(rank)).withColumn("_file", file)
    ordered = placed.join(F.broadcast(starts), "_file").repartitionById(files, F.col("_file")).sortWithinPartitions("_at", "_source", "_draw", "doc_id")
    at = F.col("_start") + F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    numbered = ordered.select("doc_id", "source", "text", at.alias("_at")).withColumn("shard", F.expr(f"cast(_at * {shards} div {max(1, total)} as int)"))
    slot = F.expr(f"_at - (cast(shard as long) * {total} + {shards - 1}) div {shards}")
    numbered.select("doc_id", "source", "text", slot.alias("slot"), "shard").sortWithinPartitions("shard", "slot").write.option("compression", "zstd").partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """(doc_id, source, text, slot, shard) of all shards; a filter by shard reads only that one's files."""
    return spark.read.schema(f"doc_id {id_type}, source string, text string, slot long, shard int").parquet(path)
