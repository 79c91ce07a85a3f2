"""Packing of texts into padded batches of a fixed token budget.

Texts of similar length share a bucket and are padded to its upper bound. The
bounds are the ones that waste the fewest padding tokens over the whole corpus:
dynamic programming finds them from the histogram of all lengths.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.ranking import positions_within
from folio.session import shared_dir

MAX_LENGTH = 4096     # tokens of the longest piece a model takes
BUCKETS = 12
BUDGET = 32_768       # tokens of a batch, padding included


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most `buckets` buckets with the least total padding.

    `lengths` are distinct and ascending, with `counts` texts each. Of equally
    good choices the one with the smallest bounds wins.
    """
    if not len(lengths):
        return []
    lengths = np.asarray(lengths, np.int64)
    texts = np.append(0, np.cumsum(counts, dtype=np.int64))
    tokens = np.append(0, np.cumsum(lengths * counts, dtype=np.int64))
    # least[j]: padding of the first j lengths in the buckets so far
    least = np.append(0, lengths * texts[1:] - tokens[1:])
    cuts = []
    for _ in range(min(buckets, len(lengths)) - 1):
        fresh, cut = least.copy(), np.zeros(len(least), np.int64)
        for j in range(1, len(least)):
            cost = least[:j] + lengths[j - 1] * (texts[j] - texts[:j]) - (tokens[j] - tokens[:j])
            cut[j] = cost.argmin()
            fresh[j] = cost[cut[j]]
        cuts.append(cut)
        least = fresh
    bounds, at = [int(lengths[-1])], len(lengths)
    for cut in reversed(cuts):
        at = int(cut[at])
        if not at:
            break
        bounds.append(int(lengths[at - 1]))
    return bounds[::-1]


def packed(docs: DataFrame, max_length: int = MAX_LENGTH, buckets: int = BUCKETS, budget: int = BUDGET) -> DataFrame:
    """Assign every token of `docs` (doc_id, n_tokens) to a batch.

    A text longer than `max_length` is cut into pieces of that length and a
    rest. Returns one row per piece: doc_id, piece (from 0), first_token,
    n_tokens, padded_length (its bucket's bound), batch (unique over all
    buckets) and place (from 0 within the batch). A batch holds as many pieces
    as its padded length fits into `budget`, at least one. Texts without tokens
    (0 or null) have nothing to pack and give no row. Equal lengths are ordered
    by doc_id; other columns of `docs` are ignored.
    """
    shared_dir(docs.sparkSession)
    # lengths may be costly to count and are read more than once
    docs = docs.select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens")).filter("n_tokens > 0").checkpoint()
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(max_length).cast("long")))
    pieces = (docs.select("doc_id", "n_tokens", first.alias("first_token"))
              .select("doc_id", F.floor(F.col("first_token") / max_length).cast("int").alias("piece"), "first_token",
                      F.least(F.lit(max_length), F.col("n_tokens") - F.col("first_token")).cast("int").alias("n_tokens")))
    # at most max_length rows reach the driver
    histogram = sorted((row["n_tokens"], row["count"]) for row in pieces.groupBy("n_tokens").count().collect())
    bounds = best_bounds(np.array([x for x, _ in histogram]), np.array([n for _, n in histogram]), buckets)
    padded = F.lit(None).cast("int")
    for bound in reversed(bounds):
        padded = F.when(F.col("n_tokens") <= bound, bound).otherwise(padded)
    numbered = positions_within(pieces.withColumn("padded_length", padded), ["padded_length"],
                                ["n_tokens", "doc_id", "piece"], "_position", kind="long")
    room = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("padded_length")))
    at = F.col("_position") - 1
    return numbered.select("doc_id", "piece", "first_token", "n_tokens", "padded_length",
                           (F.col("padded_length").cast("long") * (1 << 40) + F.floor(at / room)).alias("batch"),
                           (at % room).cast("int").alias("place"))
