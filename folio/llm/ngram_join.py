"""Join of all texts whose sets of word n-grams are similar.

MinHash signatures are cut into bands, and texts that agree on a whole band
are candidates. The numbers of rows and bands follow from the similarity
threshold and the share of pairs that must be found. Candidates are compared
on their full n-gram sets, so no reported link is below the threshold.

Texts with the same words form one class, of which only the first is compared.
Candidates are gathered through their bands' first members, never as pairs of
rows. Large gatherings are cut into parts, and every two parts are compared in
a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm import wordhash
from folio.llm.components import connected
from folio.session import shared_dir

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
BAND_ROWS = 6
#: n-grams that one comparing task holds, about.
TASK_GRAMS = 300_000
COMMON_CLASSES = 1000


def band_count(threshold: float, recall: float, rows: int) -> int:
    """Bands needed so that a pair at the threshold agrees on at least one
    with probability `recall`."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))


def _gram_sets(texts: list[str | None], size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per batch: the first text, which texts have words, the n-grams of those
    texts, and where each one's n-grams start. A text shorter than an n-gram
    is one n-gram itself."""
    for first, end, words, offsets in wordhash.batches(texts, folded=True):
        counts = np.diff(offsets)
        known = np.flatnonzero(counts)
        padded = np.concatenate([words, np.zeros(size - 1, wordhash.U64)])
        grams = wordhash.gram_hashes(padded, size)
        sizes = np.maximum(counts[known] - size + 1, 1)
        starts = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(starts - offsets[:-1][known], sizes)
        grams = grams[place]
        for at in np.flatnonzero(counts[known] < size):
            text = known[at]
            grams[starts[at]] = wordhash.mix(np.array([np.sum(
                words[offsets[text]:offsets[text + 1]] * (np.arange(1, counts[text] + 1, dtype=wordhash.U64) * 2 + 1),
                dtype=wordhash.U64)]))[0]
        yield first, first + known, grams, starts


def _signatures(rows: int, bands: int, size: int):
    keys = np.random.default_rng(5).integers(1, 1 << 62, rows * bands).astype(wordhash.U64) * wordhash.U64(2) + wordhash.U64(1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            ids = docs["doc_id"].to_numpy()
            for _, texts, grams, starts in _gram_sets(docs["text"].tolist(), size):
                if not len(texts):
                    continue
                order = np.arange(len(grams), dtype=wordhash.U64) - np.repeat(starts, np.diff(np.append(starts, len(grams)))).astype(wordhash.U64)
                spread = grams * (order * wordhash.U64(2) + wordhash.U64(1))
                whole = np.stack([np.add.reduceat(wordhash.mix(spread + wordhash.U64(seed)), starts) for seed in (1, 2)], 1)
                lows = np.stack([np.minimum.reduceat(grams * key, starts) for key in keys], 1).reshape(-1, bands, rows)
                marks = np.zeros((len(texts), bands), wordhash.U64)
                for row in range(rows):
                    marks = wordhash.mix(marks + lows[:, :, row])
                yield pd.DataFrame({"doc_id": ids[texts], "grams": np.diff(np.append(starts, len(grams))),
                                    "words_key": [x.tobytes() for x in whole], "bands": list(marks.view(np.int64))})

    return sign


def _sets(size: int):
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            sets: list[bytes] = [b""] * len(docs)
            for _, texts, grams, starts in _gram_sets(docs["text"].tolist(), size):
                for text, part in zip(texts, np.split(grams, starts[1:])):
                    sets[text] = np.unique(part).tobytes()
            yield docs.drop(columns="text").assign(grams=sets)

    return gather


def _compare(threshold: float):
    """Count links inside one task's texts, or between its two parts."""
    def compare(docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values("doc_id", ignore_index=True)
        ids, copies = docs["doc_id"].to_numpy(), docs["copies"].to_numpy()
        part = docs["part"].to_numpy()
        across = docs["low"].iloc[0] != docs["high"].iloc[0]
        bands = np.stack(docs["bands"].to_numpy())
        sets = [np.frombuffer(x, wordhash.U64) for x in docs["grams"]]
        sizes = np.array([len(x) for x in sets])
        limits = np.append(0, np.cumsum(sizes))
        names = np.unique(np.concatenate(sets), return_inverse=True)[1]
        held = np.zeros(len(names) + 1, bool)
        links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))

        def root(at: int) -> int:
            while parent[at] != at:
                parent[at] = at = parent[parent[at]]
            return at

        for a in range(len(ids) - 1):
            others = a + 1 + np.flatnonzero((bands[a + 1:] == bands[a]).any(axis=1))
            others = others[np.minimum(sizes[others], sizes[a]) >= threshold * np.maximum(sizes[others], sizes[a])]
            if across:
                others = others[part[others] != part[a]]
            if not len(others):
                continue
            held[names[limits[a]:limits[a + 1]]] = True
            shared = np.array([np.count_nonzero(held[names[limits[b]:limits[b + 1]]]) for b in others])
            held[names[limits[a]:limits[a + 1]]] = False
            linked = others[shared >= threshold * (sizes[a] + sizes[others] - shared) - 1e-9]
            links[a] += copies[linked].sum()
            links[linked] += copies[a]
            for b in linked:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
        roots = ids[[root(at) for at in range(len(ids))]]
        return pd.DataFrame({"a": ids, "b": roots, "links": links})

    return compare


def similar_texts(docs: DataFrame, words: int = WORDS, threshold: float = THRESHOLD, recall: float = RECALL,
                  rows: int = BAND_ROWS) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, class_id, links.

    `links` counts the other documents whose n-gram set has a Jaccard
    similarity of at least `threshold` with this one's; documents connected by
    links share the class_id, the smallest doc_id among them. Case and
    punctuation at word ends don't count. A null text or one without words is
    like no other: it has no links and its own id as class_id. Other columns
    of `docs` are ignored; doc_id must be unique.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signed = docs.mapInPandas(_signatures(rows, band_count(threshold, recall, rows), words),
                              "doc_id long, grams long, words_key binary, bands array<long>").checkpoint()
    classes = (signed.groupBy("words_key")
               .agg(F.min(F.struct("doc_id", "grams", "bands")).alias("_first"), F.count(F.lit(1)).alias("copies"))
               .select("words_key", "_first.*", "copies").checkpoint())
    marks = classes.select("doc_id", F.posexplode("bands").alias("band", "mark"))
    hubs = (marks.groupBy("band", "mark").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n"))
            .filter("n > 1").drop("n"))
    near = connected(marks.join(hubs, ["band", "mark"]).select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    gathered = classes.join(near.withColumnRenamed("node", "doc_id"), "doc_id").drop("words_key")
    weights = gathered.groupBy("component").agg(F.ceil(F.sum("grams") / TASK_GRAMS).cast("int").alias("parts"))
    small = F.col("parts") == 1
    total = gathered.agg(F.coalesce(F.sum("grams"), F.lit(0))).first()[0]
    bins = max(1, math.ceil(total / TASK_GRAMS))
    placed = (gathered.join(weights, "component").drop("grams")
              .withColumn("part", F.when(small, 0).otherwise(F.pmod(F.xxhash64("doc_id"), "parts")).cast("int"))
              .withColumn("task", F.when(small, F.pmod(F.xxhash64("component"), F.lit(bins)) - bins)
                          .otherwise(F.col("component"))))
    sets = (docs.join(placed, "doc_id")
            .select("doc_id", "text", "copies", "bands", "part", "parts", "task")
            .mapInPandas(_sets(words), "doc_id long, copies long, bands array<long>, part int, parts int, task long, "
                                       "grams binary"))
    # a text meets its own part and every other part of its gathering once
    meetings = (sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))
    found = (meetings.drop("other", "parts").groupBy("task", "low", "high")
             .applyInPandas(_compare(threshold), "a long, b long, links long").checkpoint())
    links = found.groupBy(F.col("a").alias("_first")).agg(F.sum("links").alias("_links"))
    joined = connected(found).select(F.col("node").alias("_first"), "component")
    judged = (classes.select("words_key", F.col("doc_id").alias("_first"), "copies")
              .join(links, "_first", "left").join(joined, "_first", "left")
              .select("words_key", "copies", F.coalesce("component", "_first").alias("class_id"),
                      (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    # At most COMMON_CLASSES classes hold more than this share of the texts. Sent to
    # every task, they spare a much-copied text from being one key of the join.
    much = F.col("copies") > signed.count() // COMMON_CLASSES
    common, texts = F.broadcast(judged.filter(much)), signed.select("doc_id", "words_key")
    members = (texts.join(common, "words_key")
               .unionByName(texts.join(common, "words_key", "left_anti").join(judged.filter(~much), "words_key"))
               .select("doc_id", "class_id", "links"))
    return (docs.select("doc_id").join(members, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("links")))
