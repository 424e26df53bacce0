"""Language of a text by a small convolutional network over bytes.

Each byte becomes a short vector; filters two, three and four bytes wide slide over a window of fixed
length; the strongest response of every filter feeds a softmax over the languages.  The network is
trained here with numpy on windows of labelled texts.  A text is cut into windows that cover it whole,
and its probabilities are the mean over them, weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.llm.columns import free_name, own_columns

#: Bytes in a window, numbers per byte, filters of each width.
WINDOW, DEPTH, FILTERS = 256, 8, 16
_WIDTHS = (2, 3, 4)
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    languages: list[str]
    bytes_: np.ndarray  # 256 x DEPTH
    filters: np.ndarray  # width 4 * DEPTH x filters; narrower filters end in zeros
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(patches, responses of all filters at all places) of uint8 windows."""
        n, length = windows.shape
        vectors = self.bytes_[windows].reshape(n, length * DEPTH)
        span = _WIDTHS[-1] * DEPTH
        patches = np.lib.stride_tricks.sliding_window_view(vectors, span, axis=1)[:, ::DEPTH].reshape(-1, span)
        all_ = (patches @ self.filters).reshape(n, -1, self.filters.shape[1])
        return patches, all_

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.maximum(self.responses(windows)[1].max(axis=1) + self.bias, 0)
        return _softmax(pooled @ self.out + self.out_bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _windows(text: bytes) -> np.ndarray:
    """All windows of a text; the last one is filled up with zeros."""
    data = np.zeros(max(1, -(-len(text) // WINDOW)) * WINDOW, np.uint8)
    data[: len(text)] = np.frombuffer(text, np.uint8)
    return data.reshape(-1, WINDOW)


def train(texts: list[str], languages: list[str], epochs: int = 10, batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network on one window of each text, cut short at random so that short texts are learnt too."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    y = np.array([names.index(x) for x in languages])
    x = np.concatenate([_windows(t.encode().lower()[:WINDOW]) for t in texts])
    f, span = len(_WIDTHS) * FILTERS, _WIDTHS[-1] * DEPTH
    narrow = (np.arange(span)[:, None] < np.repeat(_WIDTHS, FILTERS) * DEPTH).astype(np.float32)
    shape = {"bytes_": (256, DEPTH), "filters": (span, f), "bias": (f,), "out": (f, len(names)), "out_bias": (len(names),)}
    net = ByteNetwork(names, *(rng.normal(0, 0.3 if k == "bytes_" else 0.15, s).astype(np.float32) * (len(s) > 1) for k, s in shape.items()))
    net.filters *= narrow
    moments = {k: [np.zeros(s, np.float32), np.zeros(s, np.float32)] for k, s in shape.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            rows = order[at : at + batch]
            w = x[rows] * (np.arange(WINDOW) < np.where(rng.random(len(rows)) < 0.5, WINDOW, rng.integers(12, WINDOW, len(rows)))[:, None])
            patches, all_ = net.responses(w)
            place = all_.argmax(axis=1)
            pre = np.take_along_axis(all_, place[:, None], 1)[:, 0] + net.bias
            pooled = np.maximum(pre, 0)
            d_out = _softmax(pooled @ net.out + net.out_bias)
            d_out[np.arange(len(rows)), y[rows]] -= 1
            d_out /= len(rows)
            d_pre = (d_out @ net.out.T) * (pre > 0)
            # Only the patch with the strongest response of a filter takes part in its gradient.
            best = patches[np.arange(len(rows))[:, None] * all_.shape[1] + place]
            d_patch = d_pre[:, :, None] * net.filters.T
            d_bytes = np.zeros((256, DEPTH), np.float32)
            at_bytes = w[np.arange(len(rows))[:, None, None], place[:, :, None] + np.arange(_WIDTHS[-1])]
            np.add.at(d_bytes, at_bytes.ravel(), d_patch.reshape(-1, DEPTH))
            grads = {"bytes_": d_bytes, "filters": np.einsum("nfs,nf->sf", best, d_pre) * narrow, "bias": d_pre.sum(0),
                     "out": pooled.T @ d_out, "out_bias": d_out.sum(0)}
            step += 1
            for k, g in grads.items():  # Adam
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                getattr(net, k)[...] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_language_model(labelled: DataFrame, per_language: int = 400, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> ByteNetwork | None:
    """Train on a sample of about ``per_language`` texts of each language, drawn by a hash of the id,
    with one window from anywhere in each text.  Rows without text or language are left out; None
    when no row is left."""
    rows = labelled.where(F.col(text_column).isNotNull() & F.col(lang_column).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang_column).count().collect()}
    if not counts:
        return None
    share = F.element_at(F.create_map(*(F.lit(v) for k, n in counts.items() for v in (k, min(1.0, per_language / n)))), F.col(lang_column))
    draw = F.pmod(F.xxhash64(F.lit("draw"), id_column), F.lit(1_000_000)) / 1_000_000
    start = F.pmod(F.xxhash64(F.lit("window"), id_column), F.greatest(F.length(text_column) - WINDOW // 2, F.lit(1))).cast("int") + 1
    sample = rows.where(draw < share).select(F.substring(F.col(text_column), start, F.lit(WINDOW)).alias("text"), F.col(lang_column).alias("lang"))
    found = sorted(map(tuple, sample.limit(2 * per_language * len(counts)).collect()))
    return train([t for t, _ in found], [k for _, k in found]) if found else None


def predict_language(docs: DataFrame, model: ByteNetwork | None, text_column: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``lang_pred`` and ``score``, the mean probability of that language; columns
    of these names are replaced.  A text that is null or has no letter is ``und`` with score 0, as is every
    text without a model."""
    docs = docs.drop("lang_pred", "score")
    found = free_name(docs, "language")
    return docs.withColumn(found, _predictor(model)(F.col(text_column))).select(
        *own_columns(docs), F.col(f"{found}.lang").alias("lang_pred"), F.col(f"{found}.score").alias("score"))


def drop_unknown_language(docs: DataFrame, model: ByteNetwork | None, text_column: str = "text", least_score: float = 1 / 3) -> DataFrame:
    """The rows of ``docs``, as they are, whose text has a language: one that the network gives ``least_score`` or more.  By
    default that is a third, so that texts in two languages stay.  Without a model, as from a table without labels, every
    text with a letter stays."""
    if model is None:
        return docs.where(F.regexp_like(text_column, F.lit(r"\p{L}")))
    found = free_name(docs, "language")
    known = (F.col(f"{found}.lang") != UNKNOWN) & (F.col(f"{found}.score") >= least_score)
    return docs.withColumn(found, _predictor(model)(F.col(text_column))).where(known).select(own_columns(docs))


def _predictor(model: ByteNetwork | None):
    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            langs, scores = [], []
            for at in range(0, len(column), 64):
                for lang, score in _predict_texts(model, column.slice(at, 64).to_pylist()):
                    langs.append(lang)
                    scores.append(score)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return predict


def _predict_texts(model: ByteNetwork | None, texts: list[str | None]) -> list[tuple[str, float]]:
    known = [k for k, t in enumerate(texts) if model and t and next(filter(str.isalpha, t), None)]
    out = [(UNKNOWN, 0.0)] * len(texts)
    if not known:
        return out
    data = [texts[k].encode().lower() for k in known]
    windows = [_windows(d) for d in data]
    sizes = np.array([len(w) for w in windows])
    every = np.concatenate(windows)
    p = np.concatenate([model.probabilities(every[a : a + 128]) for a in range(0, len(every), 128)])
    weight = np.count_nonzero(every, axis=1).astype(np.float32)
    sums = np.add.reduceat(p * weight[:, None], np.r_[0, np.cumsum(sizes)[:-1]])
    for k, row in zip(known, sums / sums.sum(axis=1, keepdims=True)):
        out[k] = (model.languages[int(row.argmax())], min(1.0, float(row.max())))
    return out
