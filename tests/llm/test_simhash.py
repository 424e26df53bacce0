"""Near-duplicate groups against a plain all-pairs version on small tables."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from faregrid.llm import simhash


def plain_fingerprint(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_groups(fps, max_bits):
    group = {i: i for i in fps}
    ids = sorted(fps)
    for a in ids:
        for b in ids:
            if a < b and (fps[a] ^ fps[b]).bit_count() <= max_bits and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_stored_and_odd_documents(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    rows += [(900_001, None), (900_002, ""), (900_003, " \n"), (900_004, "One"), (900_005, "one"), (900_006, "ÀB cD"), (900_007, "w " * 600_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fp string")
    fps = {i: plain_fingerprint(t, 3) for i, t in rows}
    groups = plain_groups(fps, 3)
    got = simhash.near_duplicate_groups(docs, 3, 3)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got.collect()} == {i: (f"{fps[i]:016x}", groups[i]) for i in fps}
    kept = simhash.drop_near_duplicates(docs, 3, 3)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(groups.values())
    assert simhash.near_duplicate_groups(docs.limit(0), 3, 3).count() == 0


@pytest.mark.parametrize("max_bits,block", [(3, 4096), (3, 40), (1, 40), (5, 40)])
def test_links_connect_all_that_is_close(spark, max_bits, block):
    """Random fingerprints, chains and a dense cluster, with crowded grid lines cut into blocks."""
    rng = random.Random(max_bits)
    flip = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(64), n))
    fps = [rng.getrandbits(64) for _ in range(200)]
    for _ in range(150):
        fps.append(flip(fps[-1], max_bits))
    fps += [flip(fps[0], rng.randint(1, 3)) for _ in range(300)]
    fps = {i: x for i, x in enumerate(dict.fromkeys(fps))}
    df = spark.createDataFrame([(int(np.uint64(x).astype(np.int64)),) for x in fps.values()], "fp long")
    at = {int(np.uint64(x).astype(np.int64)): i for i, x in fps.items()}
    links = [(at[r.a], at[r.b]) for r in simhash.near_links(df, max_bits, block=block).collect()]
    assert all((fps[a] ^ fps[b]).bit_count() <= max_bits for a, b in links)
    group = {i: i for i in fps}
    for a, b in links:
        if group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert group == plain_groups(fps, max_bits)


def test_thousands_of_blocks_have_different_pairs(spark):
    pairs = spark.range(1).select(F.explode(simhash._block_pairs(F.lit(2999), F.lit(3000))).alias("pair")).select("pair.*")
    assert {tuple(r) for r in pairs.collect()} == {(k, 2999) for k in range(3000)}
