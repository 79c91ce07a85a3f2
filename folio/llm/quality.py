"""Text quality as a byte-level convolutional network in numpy.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it.
Learned filters slide over each chunk, the strongest response of every filter
is kept (max pooling), and the pooled responses, averaged over the chunks of
the text, pass through a small dense layer into one probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 512      # bytes in a chunk
OVERLAP = 32     # bytes that neighbouring chunks share
WIDTH = 8        # bytes a filter sees
STRIDE = 4       # bytes between two positions of a filter
EMBED = 8        # numbers that stand for one byte
FILTERS = 32
HIDDEN = 16
_BLOCK = 64      # chunks convolved at once


@dataclass
class QualityNet:
    """The network's weights, about 4,000 numbers."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def random(cls, seed: int) -> QualityNet:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        embed = (rng.standard_normal((257, EMBED)) * 0.5).astype(np.float32)
        return cls(embed, draw(WIDTH * EMBED, FILTERS), np.zeros(FILTERS, np.float32), draw(FILTERS, HIDDEN),
                   np.zeros(HIDDEN, np.float32), draw(HIDDEN, 1), np.zeros(1, np.float32))

    def weights(self) -> list[np.ndarray]:
        return list(vars(self).values())


def cut(text: str | None) -> np.ndarray:
    """Overlapping chunks of the whole text; 256 fills the last one. An empty
    or null text is one chunk of filling."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    step = CHUNK - OVERLAP
    count = max(1, -(-(len(data) - OVERLAP) // step))
    padded = np.full(count * step + OVERLAP, 256, np.int16)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


def _windows(net: QualityNet, chunks: np.ndarray) -> np.ndarray:
    """What the filters see: one row for each chunk and filter position."""
    signal = net.embed[chunks].reshape(len(chunks), -1)
    seen = np.lib.stride_tricks.sliding_window_view(signal, WIDTH * EMBED, axis=1)[:, ::STRIDE * EMBED]
    return np.ascontiguousarray(seen)


def pooled(net: QualityNet, chunks: np.ndarray) -> np.ndarray:
    """Strongest response of each filter in each chunk."""
    parts = [(_windows(net, chunks[at:at + _BLOCK]) @ net.filters).max(axis=1)
             for at in range(0, len(chunks), _BLOCK)]
    return np.maximum(np.concatenate(parts) + net.bias, 0)


def _head(net: QualityNet, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner = np.maximum(features @ net.hidden + net.hidden_bias, 0)
    logit = (inner @ net.out + net.out_bias)[:, 0]
    return inner, 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def predict(net: QualityNet, texts: list[str | None]) -> np.ndarray:
    """Probability that each text is of good quality."""
    features = np.zeros((len(texts), FILTERS), np.float32)
    held: list[np.ndarray] = []
    owners: list[int] = []

    def flush() -> None:
        if held:
            rows = pooled(net, np.concatenate(held))
            np.add.at(features, np.repeat(owners, [len(x) for x in held]), rows)
            held.clear()
            owners.clear()

    counts = np.ones(len(texts), np.float32)
    waiting = 0
    for at, text in enumerate(texts):
        chunks = cut(text)
        counts[at] = len(chunks)
        held.append(chunks)
        owners.append(at)
        waiting += len(chunks)
        if waiting >= 16 * _BLOCK:
            flush()
            waiting = 0
    flush()
    return _head(net, features / counts[:, None])[1].astype(float)


def train(texts: list[str], labels: np.ndarray, steps: int = 700, chunks_per_text: int = 3,
          batch: int = 32, rate: float = 0.006, seed: int = 7) -> QualityNet:
    """Fit the network with Adam on the log loss. Each step sees `batch` texts
    and up to `chunks_per_text` chunks of each, drawn from all of it."""
    net = QualityNet.random(seed)
    if not len(texts):
        return net
    rng = np.random.default_rng(seed)
    cuts = [cut(text) for text in texts]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-steps * batch // len(texts)))])
    for step in range(1, steps + 1):
        rows = order[(step - 1) * batch:step * batch]
        picked = [cuts[i] if len(cuts[i]) <= chunks_per_text
                  else cuts[i][rng.choice(len(cuts[i]), chunks_per_text, replace=False)] for i in rows]
        pace = rate * (1.05 - step / steps)
        for weight, slope, (mean, square) in zip(net.weights(), _slopes(net, picked, labels[rows]), moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            weight -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
    return net


def _slopes(net: QualityNet, picked: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean log loss by each weight."""
    sizes = np.array([len(x) for x in picked])
    owner = np.repeat(np.arange(len(picked)), sizes)
    chunks = np.concatenate(picked)
    seen = _windows(net, chunks)
    response = seen @ net.filters
    best = response.argmax(axis=1)
    top = np.take_along_axis(response, best[:, None, :], axis=1)[:, 0] + net.bias
    features = np.zeros((len(picked), FILTERS), np.float32)
    np.add.at(features, owner, np.maximum(top, 0))
    features /= sizes[:, None]
    inner, chance = _head(net, features)
    wrong = ((chance - labels) / len(picked)).astype(np.float32)[:, None]
    to_inner = (wrong @ net.out.T) * (inner > 0)
    to_top = (to_inner @ net.hidden.T / sizes[:, None])[owner] * (top > 0)
    row = np.arange(len(chunks))[:, None]
    at_best = seen[row, best]                                     # chunk, filter, window
    to_filters = np.einsum("cf,cfw->wf", to_top, at_best)
    to_window = to_top[:, :, None] * net.filters.T[None]          # chunk, filter, window
    places = chunks[row[:, :, None], best[:, :, None] * STRIDE + np.arange(WIDTH)]
    to_embed = np.zeros_like(net.embed)
    np.add.at(to_embed, places.ravel(), to_window.reshape(-1, EMBED))
    return [to_embed, to_filters, to_top.sum(0), features.T @ to_inner, to_inner.sum(0), inner.T @ wrong, wrong.sum(0)]


def fit(labelled: DataFrame) -> QualityNet:
    """Train on a bounded frame of (text, label), in one task.

    With no labelled rows the network stays untrained and its scores carry no
    information.
    """
    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        net = train(rows["text"].tolist(), rows["label"].to_numpy(np.float32))
        return pd.DataFrame({"at": range(7), "weights": [w.astype("<f4").tobytes() for w in net.weights()]})

    found = (labelled.groupBy().applyInPandas(learn, "at int, weights binary")
             .orderBy("at").collect())
    net = QualityNet.random(0)
    if not found:
        return net
    shapes = [w.shape for w in net.weights()]
    return QualityNet(*(np.frombuffer(row["weights"], "<f4").reshape(shape) for row, shape in zip(found, shapes)))


def scorer(net: QualityNet) -> Callable[[Column], Column]:
    """A column function that gives each text its probability of good quality."""
    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(predict(net, texts.tolist()))

    return score
