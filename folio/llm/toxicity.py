"""Toxicity from a weighted lexicon of word beginnings.

Texts are folded first: case, accents, look-alike letters of other scripts
and digits that stand for letters no longer matter, and everything else
becomes a space. An Aho-Corasick automaton then finds all entries in one pass
over the whole text. Hits inside an exception phrase don't count, and the sum
of weights is set against the number of words.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Digits and signs commonly typed for a letter.
_TYPED_FOR = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Cyrillic and Greek letters that look like Latin ones.
_LOOKS_LIKE = dict(zip("авеікмнорстухѕјԁαβεικνορτυχ", "abeikmhopctyxsjdabeikvoptux"))

#: Harmless phrases that contain an insult, as whole words in singular or plural.
EXCEPTIONS = ("trash can", "trash bin", "class clown", "circus clown", "rodeo clown", "clown fish", "pond scum",
              "soap scum")

_FLOOR = 2e-3  # added to the weight per word, so that texts without hits lie near those with very few
MOST_USES = 10
SHORTEST, LONGEST = 4, 8  # letters of a lexicon entry


class _Folding(dict):
    """Translation table that works out a character when it first appears."""

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKD", chr(code))[:1].lower()
        plain = _TYPED_FOR.get(plain, _LOOKS_LIKE.get(plain, plain))
        self[code] = plain if plain.isalpha() else "" if unicodedata.combining(plain) else " "
        return self[code]


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """Lower-case text of letters and spaces, with one space in front."""
    return " " + (text or "").translate(_FOLDING)


@dataclass(frozen=True)
class Lexicon:
    """Weights of word beginnings, and the logistic curve from weight per word to score."""

    weights: dict[str, float]
    slope: float = 2.0
    offset: float = 8.0
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(" " + entry, (len(entry), weight))
        for phrase in self.exceptions:
            for words in (phrase, phrase + "s"):
                found.add_word(" " + words, (len(words), 0.0))
        found.make_automaton()
        return found


def weight_per_word(automaton: ahocorasick.Automaton, folded: str) -> float:
    """Sum of each word's weight, over the number of words. Of several entries
    that a word begins with, the weakest counts."""
    if not len(automaton):
        return 0.0
    found: dict[int, float] = {}
    excepted: list[tuple[int, int]] = []
    for end, (size, weight) in automaton.iter(folded):
        if weight:
            found[end - size] = min(found.get(end - size, weight), weight)
        elif folded[end + 1:end + 2] in ("", " "):
            excepted.append((end - size, end))
    for start, end in excepted:
        for at in [at for at in found if start <= at < end]:
            del found[at]
    return sum(found.values()) / max(1, len(folded.split())) if found else 0.0


def _score(lexicon: Lexicon, density: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(lexicon.slope * np.log(density + _FLOOR) + lexicon.offset, -30, 30)))


def _beginnings(folded: str) -> Counter[str]:
    """Occurrences of every possible lexicon entry."""
    found: Counter[str] = Counter()
    for word, times in Counter(folded.split()).items():
        for size in range(SHORTEST, min(LONGEST, len(word)) + 1):
            found[word[:size]] += times
    return found


def learn(labelled: DataFrame, max_entries: int = 2000, evidence: float = 28.0) -> Lexicon:
    """Learn a lexicon from a bounded frame of (doc_id, text, label 0/1).

    An entry must occur in far more toxic texts: its log-likelihood ratio
    is at least `evidence`. By chance one in ten million terms reaches 28, so
    the many rare words of a corpus stay out. Its weight is the log of how much
    more often it is used in toxic texts, where a single text counts for at most
    MOST_USES, times the share of toxic texts among those that use it. Equal
    texts count once, as toxic if one of them is. With no toxic rows the lexicon is empty and every
    score is near 0.
    """
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, uses = (Counter(), Counter()), (Counter(), Counter())    # clean, toxic
        for rows in parts:
            for text, label in zip(rows["text"], rows["label"]):
                for term, times in _beginnings(fold(text)).items():
                    texts[label][term] += 1
                    uses[label][term] += min(times, MOST_USES)
        terms = list(texts[0].keys() | texts[1].keys())
        for at in range(0, len(terms), 50_000):
            part = terms[at:at + 50_000]
            yield pd.DataFrame({"term": part} | {name: [counts[term] for term in part] for name, counts in zip(
                ("clean", "toxic", "clean_uses", "toxic_uses"), texts + uses)})

    labelled = labelled.groupBy("text").agg(F.max("label").alias("label")).persist()
    try:
        counts = (labelled.mapInPandas(count, "term string, clean long, toxic long, clean_uses long, toxic_uses long")
                  .groupBy("term").agg(*(F.sum(name).alias(name) for name in ("clean", "toxic", "clean_uses", "toxic_uses")))
                  .filter("toxic >= 3"))
        totals = labelled.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
        toxic, clean = totals["toxic"] or 0, totals["clean"] or 0
        if not toxic or not clean:
            return Lexicon({})
        rate = toxic / (toxic + clean)
        hits, other = F.col("toxic"), F.col("clean")
        term = lambda seen, share: F.when(seen > 0, seen * F.log(seen / ((hits + other) * share))).otherwise(0.0)
        chosen = (counts
                  .withColumn("evidence", 2 * (term(hits, rate) + term(other, 1 - rate)))
                  .withColumn("weight", F.log((F.col("toxic_uses") + 0.5) / toxic)
                              - F.log((F.col("clean_uses") + 0.5) / clean))
                  .filter((F.col("evidence") >= evidence) & (F.col("weight") >= 3))
                  .withColumn("weight", F.col("weight") * hits / (hits + other))
                  .orderBy(F.desc("evidence"), "term").limit(max_entries).collect())
        lexicon = Lexicon({row["term"]: float(row["weight"]) for row in chosen})
        return _calibrated(lexicon, labelled)
    finally:
        labelled.unpersist()


def _calibrated(lexicon: Lexicon, labelled: DataFrame) -> Lexicon:
    """Fit the logistic curve on the weights per word of all texts."""
    @F.pandas_udf("double")
    def density(texts: pd.Series) -> pd.Series:
        automaton = lexicon.automaton()
        return texts.map(lambda text: weight_per_word(automaton, fold(text))).astype(float)

    rows = labelled.select(density("text").alias("density"), "label").toPandas()
    x, y = np.log(rows["density"].to_numpy() + _FLOOR), rows["label"].to_numpy(float)
    slope, offset = lexicon.slope, lexicon.offset
    for _ in range(50):  # Newton steps; the small penalty keeps a perfect split finite
        chance = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        spread = chance * (1 - chance)
        pull = np.array([np.sum((chance - y) * x) + 0.1 * slope, np.sum(chance - y) + 0.01 * offset])
        bend = np.array([[np.sum(spread * x * x) + 0.1, np.sum(spread * x)],
                         [np.sum(spread * x), np.sum(spread) + 0.01]])
        move = np.linalg.solve(bend, pull)
        move *= min(1.0, 2.0 / (np.abs(move).max() + 1e-9))
        slope, offset = slope - move[0], offset - move[1]
    if not math.isfinite(slope + offset) or slope <= 0:
        return lexicon
    return Lexicon(lexicon.weights, float(slope), float(offset), lexicon.exceptions)


def scorer(lexicon: Lexicon) -> Callable[[Column], Column]:
    """A column function that scores each whole text from 0 to 1."""
    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in parts:
            density = np.array([weight_per_word(automaton, fold(text)) for text in texts], float)
            yield pd.Series(_score(lexicon, density))

    return score
