"""Groups and links equal those found by comparing all byte ranges, with ids from the libraries themselves."""

from __future__ import annotations

import os
import random
from bisect import bisect_right
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from faregrid.llm import alignment, queries

# Made-up parts of texts, with blanks, signs and special strings as they should not be.
PARTS = [" ", " ", "  ", "\n", "\n\n", "\t", "a", "the", "é", "ß", "日本", "😀", "'s", "12", "<s>", "<|endoftext|>", "▁", " ", "　", "\x1c", "\x00", "ing", ".", ",", "\r\n", "́", "ﬁ", "X", "_"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


@pytest.fixture(scope="module")
def by_library(files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b, as_text = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1]), decoders.ByteLevel()
    a.encode_special_tokens = True

    def ids(text):
        """Ids and ends of the tokens of both, or nothing."""
        if not text:
            return [], [], [], []
        encoded, of_b = a.encode(f" {text}", add_special_tokens=False), b.encode(text)
        assert as_text.decode(encoded.tokens) == f" {text}"
        pieces = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(of_b, map(b.id_to_piece, of_b))]
        if b"".join(pieces) != f" {text}".encode():
            return [], [], [], []
        signs = alignment._byte_signs()
        ends = lambda parts: list(accumulate(map(len, parts)))
        return encoded.ids, of_b, ends([bytes(signs[c] for c in t) for t in encoded.tokens]), ends(pieces)

    return ids


def plain_groups(a, b):
    """Sizes of the groups, from the set of ends that both have."""
    both = sorted(set(a) & set(b))
    count = lambda ends: [bisect_right(ends, high) - bisect_right(ends, low) for low, high in zip([0, *both], both)]
    return count(a), count(b)


@given(st.lists(st.integers(1, 4), min_size=1, max_size=60), st.lists(st.integers(1, 4), min_size=1, max_size=60))
def test_groups_of_any_ends(a, b):
    size = max(sum(a), sum(b)) + 1
    a, b = ([sum(x[: k + 1]) for k in range(len(x))] + [size] for x in (a, b))
    groups, odd = alignment.token_groups(a, b)
    sizes = [(1, 1)] * groups
    for at, m, n in odd:
        sizes[at] = (m, n)
    assert sizes == list(zip(*plain_groups(a, b)))


def test_ids_equal_the_libraries(files, by_library):
    pair, rng = alignment.TokenPair(*files), random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 25))) for _ in range(5000)]
    for text in [*texts, "^" * 200_000, " " * 60_000 + "a", "x" * 100_000 + " y"]:
        a, b = pair.ids(text)
        assert (a.tolist(), b.tolist()) == by_library(text)[:2], text[:100]


@pytest.mark.parametrize("most_sent", [500_000, 20, 0])
def test_figures_equal_plain_counting(spark, files, by_library, most_sent):
    rng = random.Random(4)
    docs = [(i, "".join(rng.choices(PARTS[6:], k=rng.randint(0, 12))) + rng.choice(["", " the thing", " being there"])) for i in range(150)]
    docs += [(150, None), (151, ""), (None, "the thing"), (None, None), (3, "the thing"), (3, "the thing"), (152, "a ▁ b"), (153, "the being " * 30_000)]
    want, links = [], Counter()
    for i, text in docs:
        a, b, of_a, of_b = by_library(text)
        sizes = plain_groups(of_a, of_b)
        at_a, at_b, groups = 0, 0, []
        for m, n in zip(*sizes):
            groups.append((a[at_a : at_a + m], b[at_b : at_b + n]))
            at_a, at_b = at_a + m, at_b + n
        links.update((g[-1], h[-1]) for g, h in groups)
        want.append((i, len(a), len(b), groups))
    most = Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    numbers = lambda ids: ",".join(map(str, ids))
    rows = []
    for i, n_a, n_b, groups in want:
        counts = [(links[g[-1], h[-1]], most[h[-1]]) for g, h in groups]
        text = ";".join(f"{numbers(g)}|{numbers(h)}" for g, h in groups)
        rows.append((i, n_a, n_b, len(groups), len(groups), sum(n == m for n, m in counts), sum(n for n, _ in counts), text and sha256(text.encode()).hexdigest()))
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as pair", "2 as links", "3 as n_a").repartition(4)
    assert Counter(map(tuple, queries.alignment_digests(table, *files, most_sent).collect())) == Counter(rows)


def test_groups_as_text(spark, files):
    rows = alignment.align_tokens(spark.createDataFrame([(1, "the being"), (2, None)], "doc_id long, text string"), *files).collect()
    assert [(r.doc_id, r.n_a, r.n_b, r.groups, len(r.links)) for r in rows] == [(1, 2, 2, "262|272;852|1250", 2), (2, 0, 0, "", 0)]


def test_no_documents(spark, files):
    assert queries.alignment_digests(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
