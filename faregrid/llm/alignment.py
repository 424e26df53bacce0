"""Which tokens of one tokenizer stand where tokens of another one stand.

Both tokenizers cut a text into tokens that cover the same bytes.  Byte offsets at which tokens of both end
cut the two sequences into groups; most groups are one token against one.  The search compares the two lists of
ends at the current difference of indices and doubles its stride as long as all ends agree, so such stretches are
jumped.  Where ends differ, the group is closed token by token and the difference of indices is updated.

The last tokens of a group end together and are linked.  How often a pair of ids is linked in the whole corpus
tells which token of the one vocabulary stands for a token of the other.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.sources.workspace import materialize, new_run_dir

_MOST_WORDS = 300_000
#: A tokenizer that works on bytes of pre-tokens, and how it finds these.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
_PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONG_RUN = re.compile(r"\s{50000}|[^\w\s]{50000}|_{50000}")


def token_groups(a: list[int], b: list[int]) -> tuple[int, list[tuple[int, int, int]]]:
    """The number of groups, and (group, tokens of a, tokens of b) for each that is not one against one.

    ``a`` and ``b`` are the offsets at which tokens end, ascending; their last ones are equal."""
    i = j = groups = 0
    size, odd = len(a), []
    while i < size:
        start, stride = i, 1
        while i < size and a[i : i + stride] == b[j : j + stride]:
            i, j, stride = i + stride, j + stride, 2 * stride
        while stride > 1:  # the ends differ within this stride
            stride //= 2
            if a[i : i + stride] == b[j : j + stride]:
                i, j = i + stride, j + stride
        if i >= size:
            return groups + size - start, odd
        groups += i - start
        first_a, first_b = i, j
        while (end := a[i]) != (other := b[j]):
            if end < other:
                i += 1
            else:
                j += 1
        i, j = i + 1, j + 1
        odd.append((groups, i - first_a, j - first_b))
        groups += 1
    return groups, odd


class TokenPair:
    """Ids of both tokenizers for a text that a space precedes.

    ``a_definition`` is a file's text for a byte-level tokenizer of the ``tokenizers`` library, ``b_model`` the content
    of a ``sentencepiece`` model.  The first one's vocabulary is applied by ``tiktoken``, which is several times faster and
    gives the same ids if they follow the order of merges.  The second one's ids are kept by word."""

    def __init__(self, a_definition: str, b_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.library, self.b = Tokenizer.from_str(a_definition), SentencePieceProcessor(model_proto=b_model)
        self.library.encode_special_tokens = True
        definition, signs = json.loads(a_definition), _byte_signs()
        if definition["normalizer"] or definition["pre_tokenizer"] != _BYTE_LEVEL:
            raise ValueError("the first tokenizer is not a plain byte-level one")
        vocabulary = definition["model"]["vocab"]
        ranks = {bytes(signs[c] for c in token): i for token, i in vocabulary.items() if all(c in signs for c in token)}
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in definition["model"]["merges"]]
        if merged != sorted(merged) or len(ranks) < len(merged) + 256:
            raise ValueError("the first tokenizer's ids do not follow the order of its merges")
        used = {t: i for t, i in ranks.items() if len(t) == 1 or i >= merged[0]}
        self.a = Encoding("first", pat_str=_PRE_TOKENS, mergeable_ranks=used, special_tokens={})
        self.a_lengths = np.zeros(self.library.get_vocab_size(), np.int64)
        self.a_lengths[list(ranks.values())] = list(map(len, ranks))
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        if any(b" " in p.lstrip(b" ") or (b"\n" in p and len(p) > 1) for p in self.b_bytes):
            raise ValueError("the second tokenizer has pieces that reach over blanks")
        self.b_lengths = np.array([len(p) for p in self.b_bytes])
        self.texts = [f"{i}{sign}" for sign in ",|;" for i in range(max(len(self.a_lengths), len(self.b_lengths)))]
        self.words: dict[str, bytes | None] = {}

    def _words(self, text: str) -> list[str]:
        """The text in parts between which the second tokenizer joins nothing: words, or whole lines if blanks follow each
        other in them.  A part without a line feed at its start has a space in front."""
        if "  " not in text and text[0] != " ":
            return text.replace("\n", " \n").split(" ")
        parts = []
        for k, line in enumerate(text.split("\n")):
            line = f"\n{line}" if k else line
            parts += [line] if "  " in line or (not k and line[:1] == " ") else line.split(" ")
        return parts

    def _learn(self, words: list[str]) -> None:
        for word, ids in zip(words, self.b.encode(words, num_threads=1)):
            if word[:1] == "\n":
                ids, data = ids[1:], word.encode()  # without the blank that the model puts in front
            else:
                ids, data = ids or [self.b.piece_to_id("▁")], f" {word}".encode()
            self.words[word] = array("i", ids).tobytes() if b"".join([self.b_bytes[i] for i in ids]) == data else None

    def ids(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both; none if the text is empty or if the tokens of the second do not give the text again."""
        none = np.zeros(0, np.int32)
        if not text:
            return none, none
        if len(self.words) > _MOST_WORDS:
            self.words.clear()
        words = self._words(text)
        if new := list(set(words).difference(self.words)):
            self._learn(new)
        b = [self.words[w] for w in words]
        for word in new:
            if len(word) > 100:
                del self.words[word]
        if None in b:
            return none, none
        text = f" {text}"
        # Very long runs of signs or blanks are too deep for the faster library.
        slow = len(text) > 50_000 and _LONG_RUN.search(text)
        a = self.library.encode(text, add_special_tokens=False).ids if slow else self.a.encode_ordinary(text)
        return np.array(a, np.int32), np.frombuffer(b"".join(b), np.int32)

    def align(self, text: str) -> tuple[int, int, np.ndarray, str]:
        """How many tokens of each there are, the ids that are linked in each group, and all groups as text."""
        a, b = self.ids(text)
        groups, odd = token_groups(np.cumsum(self.a_lengths[a]).tolist(), np.cumsum(self.b_lengths[b]).tolist())
        a_sizes, b_sizes = np.ones(groups, np.int32), np.ones(groups, np.int32)
        if odd:
            at, of_a, of_b = np.array(odd).T
            a_sizes[at], b_sizes[at] = of_a, of_b
        a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
        tokens = np.empty(len(a) + len(b), np.int32)
        tokens[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = a
        tokens[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = b
        # Ids as text, with the sign that follows: a comma, or what ends the group's tokens of either.
        tokens[a_ends + b_ends - b_sizes - 1] += len(self.texts) // 3
        tokens[a_ends + b_ends - 1] += len(self.texts) // 3 * 2
        groups_text = "".join(map(self.texts.__getitem__, tokens.tolist()))[:-1]
        return len(a), len(b), a[a_ends - 1].astype(np.int64) * len(self.b_lengths) + b[b_ends - 1], groups_text


def _byte_signs() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible characters of Latin-1 for
    themselves, those from U+0100 on for the other bytes in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def _token_pair(a_definition: str, b_model: bytes) -> TokenPair:
    """The dictionaries that all tasks of one Python worker share."""
    return TokenPair(a_definition, b_model)


def vocabulary_size(b_model: bytes) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=b_model).get_piece_size()


def align_tokens(docs: DataFrame, a_definition: str, b_model: bytes) -> DataFrame:
    """(doc_id, n_a, n_b, groups, links) per row of ``docs``: how many tokens two tokenizers give a text with a space in front,
    the groups in order as ``a1,a2|b1;a3|b2``, and for each group its linked pair of ids as one number, the first id times
    the size of the second vocabulary plus the second id.

    A text that is null or empty, or that the tokens of either do not give again, has no tokens and no groups.  Repeated
    rows and rows without doc_id are aligned each by itself; other columns are ignored; an empty table gives an empty
    result."""
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    sent = spark.sparkContext.broadcast((a_definition, b_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _token_pair(*sent.value)
        for whole in batches:
            for batch in (whole.slice(at, 200) for at in range(0, whole.num_rows, 200)):
                n_a, n_b, links, groups = zip(*(pair.align(text.as_py() or "") for text in batch.column(1)))
                ends = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
                yield pa.record_batch([batch.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()),
                                       pa.ListArray.from_arrays(ends, pa.array(np.concatenate(links)))], names=["doc_id", "n_a", "n_b", "groups", "links"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_a long, n_b long, groups string, links array<long>")


def link_counts(aligned: DataFrame, second_ids: int) -> DataFrame:
    """(pair, n, best): how often each pair of ids is linked in all documents, and whether no other id of the first
    tokenizer is linked more often with its id of the second, whose vocabulary has ``second_ids`` ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        as_batch = lambda: pa.record_batch([pa.array(pairs), pa.array(counts)], names=["pair", "n"])
        for whole in batches:
            for batch in (whole.slice(at, 1000) for at in range(0, whole.num_rows, 1000)):
                new, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
                pairs, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
                if len(pairs) > 1_000_000:
                    yield as_batch()
                    pairs, counts = pairs[:0], counts[:0]
        yield as_batch()

    counted = aligned.select("links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counted = materialize(counted, new_run_dir(aligned.sparkSession, "linked-pairs"))
    second = F.col("pair") % second_ids
    most = counted.groupBy(second.alias("_second")).agg(F.max("n").alias("_most"))
    return counted.join(most, second == F.col("_second")).select("pair", "n", (F.col("n") == F.col("_most")).alias("best"))


def with_link_figures(aligned: DataFrame, second_ids: int, most_sent: int = 500_000) -> DataFrame:
    """``aligned``, which must be stored, with ``n_best`` and ``count_sum`` in place of ``links``: how many links have the most
    frequent pair of their second id, and the sum of the counts of all links' pairs.

    The ``most_sent`` most frequent pairs go to all tasks.  Others are looked up by a join, in which none of them can be
    frequent."""
    spark, work = aligned.sparkSession, new_run_dir(aligned.sparkSession, "alignment")
    pairs = materialize(link_counts(aligned, second_ids), f"{work}/pairs")
    top = pairs.orderBy(F.desc("n"), "pair").limit(most_sent).toArrow().sort_by("pair")
    sent = spark.sparkContext.broadcast(tuple(np.append(top[c].to_numpy(), last) for c, last in (("pair", -1), ("n", 0), ("best", 0))))
    own = [c for c in aligned.columns if c != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = sent.value
        for whole in batches:
            for batch in (whole.slice(at, 1000) for at in range(0, whole.num_rows, 1000)):
                links, sizes = batch.column(len(own)).flatten().to_numpy(), batch.column(len(own)).value_lengths().to_numpy()
                place = np.searchsorted(known[:-1], links)
                place[known[place] != links] = len(known) - 1  # the last entry stands for pairs that are not known
                ends = np.cumsum([0, *sizes])
                sums = [np.diff(np.append(0, np.cumsum(values[place]))[ends]) for values in (best.astype(np.int64), n)]
                rare = place == len(known) - 1
                rare_ends = pa.array(np.append(0, np.cumsum(rare))[ends], pa.int32())
                yield pa.record_batch([*batch.columns[:-1], *map(pa.array, sums), pa.ListArray.from_arrays(rare_ends, pa.array(links[rare]))], names=[*own, "n_best", "count_sum", "rare"])

    schema = T.StructType([*(aligned.schema[c] for c in own), *(T.StructField(c, T.LongType()) for c in ("n_best", "count_sum")), T.StructField("rare", T.ArrayType(T.LongType()))])
    figures = aligned.select(*own, "links").mapInArrow(run, schema)
    if len(top) < most_sent:  # all pairs were sent
        return figures.drop("rare")
    figures = materialize(figures.withColumn("_row", F.monotonically_increasing_id()), f"{work}/figures")
    rare = figures.select("_row", F.explode("rare").alias("pair")).join(pairs, "pair").groupBy("_row").agg(
        F.count_if("best").alias("_best"), F.sum("n").alias("_n"))
    more = lambda name, by: (F.col(name) + F.coalesce(F.col(by), F.lit(0))).alias(name)
    return figures.join(rare, "_row", "left").select(*own, more("n_best", "_best"), more("count_sum", "_n"))
