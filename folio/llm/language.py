"""Language identification by multinomial naive Bayes over hashed character n-grams.

Runs of one to three characters of the lower-cased text are hashed into a
fixed number of buckets. The model is one matrix of log probabilities, buckets
by languages, small enough to send to every executor. A batch is scored from
its n-grams only: their rows of the matrix are looked up and summed per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
LENGTHS = (1, 2, 3)
UNDETERMINED = "und"
_BLOCK = 1 << 18  # characters scored at once


@dataclass(frozen=True)
class LanguageModel:
    """languages[i] has the log prior prior[i] and the log chances chances[i],
    one for each bucket and a 0 for characters where no n-gram starts."""

    languages: list[str]
    prior: np.ndarray
    chances: np.ndarray


def _codes(text: str) -> np.ndarray:
    """Code points of the lower-cased text, everything but letters as a space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where((codes >= 97) & (codes <= 122) | (codes >= 0xAA), codes, np.uint32(32))


def _grams(codes: np.ndarray, size: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each character."""
    count = len(codes) - size + 1
    value = np.full(max(count, 0), size * 2654435761 & 0xFFFFFFFF, np.uint32)
    for at in range(size):
        value = (value ^ codes[at:at + count]) * np.uint32(2246822519)
        value ^= value >> np.uint32(15)
    return (value & np.uint32(BUCKETS - 1)).astype(np.intp)


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def count_grams(text: str) -> np.ndarray:
    """Occurrences of every bucket in a text."""
    codes = _codes(" " + text + " ")
    return sum(np.bincount(_grams(codes, size), minlength=BUCKETS) for size in LENGTHS)


def learn(labelled: DataFrame, parts: int = 8) -> LanguageModel:
    """Fit from a bounded frame of (text, lang). Each of `parts` tasks sends
    one row of counts per language, so the driver receives a fixed amount for
    each language, whatever the number of texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for rows in batches:
            for text, lang in zip(rows["text"], rows["lang"]):
                if _has_letter(text):
                    totals[lang] = totals.get(lang, 0) + count_grams(text)
                    texts[lang] = texts.get(lang, 0) + 1
        for lang, counts in totals.items():
            yield pd.DataFrame({"lang": [lang], "texts": [texts[lang]], "counts": [counts.astype("<i8").tobytes()]})

    totals: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for row in (labelled.select("text", "lang").repartition(parts)
                .mapInPandas(count, "lang string, texts long, counts binary").toLocalIterator()):
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.frombuffer(row["counts"], "<i8")
        texts[row["lang"]] = texts.get(row["lang"], 0) + row["texts"]
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS + 1), np.float32))
    counts = np.stack([totals[lang] for lang in languages], 1) + 0.5
    prior = np.log([texts[lang] / sum(texts.values()) for lang in languages])
    chances = np.vstack([np.log(counts / counts.sum(0)), np.zeros(len(languages))]).T
    return LanguageModel(languages, prior, np.ascontiguousarray(chances, np.float32))


def log_scores(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Log of prior times likelihood of each language for each text."""
    result = np.tile(model.prior.astype(float), (len(texts), 1))
    at = 0
    while at < len(texts):
        group, size = [], 0
        while at + len(group) < len(texts) and (not group or size < _BLOCK):
            group.append(" " + texts[at + len(group)] + " ")
            size += len(group[-1])
        # lower() may change lengths, so the limits are taken afterwards
        parts = [_codes(text) for text in group]
        codes = np.concatenate([np.append(part, np.zeros(2, np.uint32)) for part in parts])
        starts = np.cumsum([0] + [len(part) + 2 for part in parts[:-1]])
        for low in range(0, len(codes), _BLOCK):  # one very long text is summed in blocks
            for n in LENGTHS:
                block = _grams(codes[low:low + _BLOCK + n - 1], n)
                for place in range(n):  # n-grams that reach into the gap between two texts belong to neither
                    block[codes[low + place:low + place + len(block)] == 0] = BUCKETS
                first = int(np.searchsorted(starts, low, "right")) - 1
                last = int(np.searchsorted(starts, low + len(block)))
                edges = np.maximum(starts[first:last] - low, 0)
                for lang, chances in enumerate(model.chances):
                    result[at + first:at + last, lang] += np.add.reduceat(chances[block], edges)
        at += len(group)
    return result


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Most likely language of each text and its probability. A null text, one
    without letters and every text under an empty model is `und` with 0."""
    names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    known = [i for i, text in enumerate(texts) if _has_letter(text)] if model.languages else []
    if known:
        logs = log_scores(model, [texts[i] for i in known])
        best = logs.argmax(axis=1)
        scores[known] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        for i, lang in zip(known, best):
            names[i] = model.languages[lang]
    return names, scores


def predictor(model: LanguageModel) -> Callable[[Column], Column]:
    """A column function that gives each whole text struct(lang, score)."""
    @F.pandas_udf("lang string, score double")
    def identify(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            names, scores = predict(model, texts.tolist())
            yield pd.DataFrame({"lang": names, "score": scores})

    return identify
