"""Fingerprints of texts from terms of middling document frequency.

Very common terms say little about a text and very rare ones change with every
typing error, so only terms within a band of document frequency, and thus of
inverse document frequency, count. The terms of the band are dealt into
randomised lexicon subsets. For each subset a text's distinct terms in it are
sorted and hashed, and the fingerprint is the list of these hashes. An edit
changes only the hashes of subsets whose terms it touches.

Everything here is a column expression; no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.ranking import next_marked

#: Band of document frequency, as shares of all documents. The lower limit
#: bounds the lexicon: it has at most (distinct terms per text) / share terms.
RAREST, COMMONEST = 0.01, 0.3
#: (first bit, cells, kept): bits of a term's hash deal the lexicon into `cells`
#: subsets, of which the first `kept` are used. Few large subsets serve short
#: texts, small ones long texts.
DEALS = ((0, 16, 16), (8, 64, 32), (16, 256, 48))
SUBSETS = sum(kept for _, _, kept in DEALS)
#: Hexadecimal digits of one subset's hash.
DIGITS = 4
#: Digits of a subset of which a text has no term: the hash of an empty list.
_NONE = "002A"


def terms(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def learn(docs: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> list[int]:
    """Hashes of the terms in the band, by document frequency over all of `docs`."""
    total = docs.count()
    counts = (docs.select(F.explode(F.array_distinct(terms(F.col("text")))).alias("term"))
              .groupBy("term").count()
              .filter((F.col("term") != "") & (F.col("count") >= max(2, math.ceil(rarest * total)))
                      & (F.col("count") <= commonest * total)))
    return sorted(row["key"] for row in counts.select(F.xxhash64("term").alias("key")).collect())


def _shown(key: Column) -> Column:
    return F.lpad(F.right(F.hex(key), F.lit(DIGITS)), DIGITS, "0")


def _dealt(keys: Column, bit: int, cells: int, kept: int) -> Column:
    """Digits of the first `kept` of `cells` subsets, for a text's sorted keys."""
    cell = lambda key: F.shiftright(key, bit).bitwiseAND(F.lit(cells - 1))
    subset = lambda some, at: _shown(F.xxhash64(F.filter(some, lambda key: cell(key) == at)))
    every = lambda some: F.array_join(
        F.transform(F.sequence(F.lit(0), F.lit(kept - 1)), lambda at: subset(some, at)), "")
    return F.transform(F.array(F.filter(keys, lambda key: cell(key) < kept)), every)[0]


def fingerprint(lexicon: list[int], text: Column) -> Column:
    """Fingerprint of a text: DIGITS hexadecimal digits for each subset. A text
    without any term of the band is hashed as a whole, and the 512 bits of that
    hash fill all places, so it is like no other text. Equal texts have equal
    fingerprints, and a null text has that of an empty one."""
    band = F.split(F.lit(" ".join(map(str, lexicon)) or "0"), " ").cast("array<long>")
    held = F.sort_array(F.array_intersect(F.transform(terms(text), lambda term: F.xxhash64(term)), band))
    digits = lambda mine: F.concat(*(_dealt(mine, *deal) for deal in DEALS))
    # a list of one element keeps `held` from being worked out for every subset
    found = F.transform(F.array(held), digits)[0]
    digest = F.upper(F.sha2(F.coalesce(text, F.lit("")), 512))
    whole = F.rpad(digest, SUBSETS * DIGITS, digest)
    return F.transform(F.array(found), lambda made: F.when(made == _NONE * SUBSETS, whole).otherwise(made))[0]


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes among the subsets of which either text has terms."""
    places = F.sequence(F.lit(0), F.lit(SUBSETS - 1))
    part = lambda text, at: F.substring(text, at * DIGITS + 1, F.lit(DIGITS))
    used = F.size(F.filter(places, lambda at: (part(one, at) != _NONE) | (part(other, at) != _NONE)))
    equal = F.size(F.filter(places, lambda at: (part(one, at) == part(other, at)) & (part(one, at) != _NONE)))
    return F.when(one == other, F.lit(1.0)).otherwise(equal / F.greatest(used, F.lit(1)))


def with_successor(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id): the next larger doc_id, and for the last the first."""
    ids = docs.select("doc_id", F.lit(0).alias("_all"))
    first = ids.agg(F.min("doc_id")).first()[0]
    following = next_marked(ids, "_all", "doc_id", F.lit(True), "next_id")
    return following.select("doc_id", F.coalesce("next_id", F.lit(first)).alias("next_id"))


def edit_stability(docs: DataFrame, lexicon: list[int]) -> DataFrame:
    """How fingerprints of (doc_id, text) rows react to heavy edits.

    Each text's second half is overwritten with the start of the next text, by
    doc_id. One row per text: its fingerprint, the edited text's, and the
    likeness of its fingerprint to the edited text's and to the next text's.
    """
    text = F.coalesce("text", F.lit(""))
    printed = docs.select("doc_id", text.alias("text"), fingerprint(lexicon, F.col("text")).alias("fingerprint"))
    sizes = docs.select("doc_id", F.length(text).alias("n_chars"))
    asked = (with_successor(docs).join(sizes, "doc_id")
             .select(F.col("doc_id").alias("owner"), "next_id", F.floor(F.col("n_chars") / 2).cast("int").alias("half")))
    starts = (printed.join(asked, F.col("doc_id") == F.col("next_id"))
              .select("owner", "half", F.expr("substring(text, 1, half)").alias("start"),
                      F.col("fingerprint").alias("next_fingerprint")))
    edited = F.expr("concat(substring(text, 1, length(text) - half), start)")
    return (printed.join(starts, F.col("doc_id") == F.col("owner"))
            .select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint",
                    "next_fingerprint")
            .withColumn("edited_fingerprint", fingerprint(lexicon, F.col("edited")))
            .select("doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))
