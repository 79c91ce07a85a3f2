"""Removal of word sequences that the corpus has already shown.

Every run of `size` consecutive words gets a label: its leading bits are a hash
of the first words, the next ones of more words and the last of the whole run.
A histogram of leading bits divides the labels into groups that fit in memory;
labels with a frequent beginning are spread over several groups by a hash of
the whole label. Runs that share a label within a group are candidates. The
words of candidates are hashed in full, and of equal ones all but the first go.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from folio.llm import wordhash
from folio.llm.wordhash import U64

SIZE = 20                 # words in a repeated run
SLOT_BITS = 14            # leading bits that the histogram counts
GROUP_SUFFIXES = 2_000_000  # suffixes that one task sorts, about
_BATCH = 1 << 23          # bytes of text labelled at once


def _labels(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions where a run of `size` words starts in one text, and the
    runs' labels: 12 bits of a quarter of the run, 8 of half, 44 of all."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    starts = np.arange(counts.sum()) + np.repeat(offsets[:-1] - (np.cumsum(counts) - counts), counts)
    if not len(starts):
        return starts, np.zeros(0, U64)
    quarter, half = (wordhash.gram_hashes(words, max(1, size // part))[starts] for part in (4, 2))
    whole = wordhash.gram_hashes(words, size)[starts]
    return starts, (quarter >> U64(52) << U64(52)) | (half >> U64(56) << U64(44)) | (whole >> U64(20))


def _histogram(size: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots = np.zeros(1 << SLOT_BITS, np.int64)
        for docs in batches:
            for _, _, words, offsets in wordhash.batches(docs["text"].tolist()):
                labels = _labels(words, offsets, size)[1]
                slots += np.bincount((labels >> U64(64 - SLOT_BITS)).astype(np.intp), minlength=len(slots))
        used = np.flatnonzero(slots)
        yield pd.DataFrame({"slot": used, "n": slots[used]})

    return count


class Division:
    """Which group a label belongs to. Neighbouring light slots share a group;
    a heavy slot is divided further by a hash of the whole label."""

    def __init__(self, weights: np.ndarray, target: int):
        self.parts = np.maximum(1, -(-weights // target)).astype(U64)
        filled = np.cumsum(np.where(self.parts > 1, 0, weights)) // target
        # a heavy slot starts a new range of groups, and so does what follows it
        heavy = (self.parts > 1).astype(np.int64)
        fresh = np.zeros(len(weights), np.int64)
        fresh[1:] = (np.diff(filled) > 0) | (heavy[1:] > 0) | (heavy[:-1] > 0)
        width = np.where(fresh > 0, np.append(1, self.parts[:-1].astype(np.int64)), 0)
        self.first = np.cumsum(width).astype(U64)
        self.groups = int(self.first[-1] + self.parts[-1])

    def group(self, labels: np.ndarray) -> np.ndarray:
        slot = (labels >> U64(64 - SLOT_BITS)).astype(np.intp)
        rest = wordhash.mix(labels) >> U64(32)
        return (self.first[slot] + (rest * self.parts[slot] >> U64(32))).astype(np.int64)


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed differences of ascending whole numbers."""
    return pa.compress(np.diff(numbers, prepend=0).astype("<i8").tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, count: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(pa.decompress(data, decompressed_size=8 * count, codec="zstd", asbytes=True), "<i8"))


def _by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each key with the rows that have it, in their order."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    for rows in np.split(order, cuts) if len(order) else []:
        yield keys[rows[0]], rows


def _short(labels: np.ndarray) -> bytes:
    """The leading 6 bytes of each label."""
    return labels.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _equal_neighbours(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each row but the first in `order`: is its key that of the row before?"""
    equal = keys[order[1:]] == keys[order[:-1]]
    return equal if keys.ndim == 1 else equal.all(axis=1)


_SUFFIXES = "task long, docs binary, n_docs long, froms binary, places binary, n long, labels binary"
_PLACES = "bucket long, texts binary, places binary, n long"
_DIGESTS = "task long, texts binary, places binary, n long, digests binary"


def _suffixes(size: int, division: Division, buckets: int):
    """One row for each batch of texts and group: its suffixes. Of suffixes with
    equal labels in a batch only the first goes on to a group; all of them are
    candidates and travel to the bucket of their text without a label."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            docs = docs.sort_values("doc_id")
            ids = docs["doc_id"].to_numpy()
            for first, _, words, offsets in wordhash.batches(docs["text"].tolist(), _BATCH):
                starts, labels = _labels(words, offsets, size)
                order = np.argsort(labels, kind="stable")
                equal = _equal_neighbours(labels, order)
                again, shared = np.zeros(len(labels), bool), np.zeros(len(labels), bool)
                again[order[1:]] = shared[order[1:]] = equal
                shared[order[:-1]] |= equal
                alone, shared = np.flatnonzero(~again), np.flatnonzero(shared)
                bucket = ids[first + np.searchsorted(offsets, starts[shared], "right") - 1] % buckets
                rows = []
                for some, tasks in ((alone, division.group(labels[alone])), (shared, -1 - bucket)):
                    for task, at in _by_key(tasks):
                        places = starts[some[at]]
                        owner = np.unique(np.searchsorted(offsets, places, "right") - 1)
                        rows.append((task, _packed(ids[first + owner]), len(owner), _packed(offsets[owner]),
                                     _packed(places), len(at), _short(labels[some[at]]) if task >= 0 else b""))
                yield pd.DataFrame(rows, columns=["task", "docs", "n_docs", "froms", "places", "n", "labels"])

    return pack


def _by_bucket(text: np.ndarray, place: np.ndarray, buckets: int) -> pd.DataFrame:
    """Word positions in texts, packed by the bucket of their text."""
    order = np.lexsort((place, text))
    text, place = text[order], place[order]
    found = [(bucket, _packed(text[at]), _packed(place[at]), len(at)) for bucket, at in _by_key(text % buckets)]
    return pd.DataFrame(found, columns=["bucket", "texts", "places", "n"])


def _candidates(buckets: int):
    """Suffixes of one group that share their label with another one."""
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        texts, places = [], []
        for row in rows.itertuples():
            ids, froms = _unpacked(row.docs, row.n_docs), _unpacked(row.froms, row.n_docs)
            at = _unpacked(row.places, row.n)
            owner = np.searchsorted(froms, at, "right") - 1
            texts.append(ids[owner])
            places.append(at - froms[owner])
        text, place = np.concatenate(texts), np.concatenate(places)
        if rows["task"].iloc[0] >= 0:
            labels = np.zeros((len(text), 8), np.uint8)
            labels[:, 2:] = np.frombuffer(b"".join(rows["labels"]), np.uint8).reshape(-1, 6)
            labels = labels.view("<u8")[:, 0]
            order = np.argsort(labels)
            equal = _equal_neighbours(labels, order)
            shared = np.zeros(len(text), bool)
            shared[order[1:]] = equal
            shared[order[:-1]] |= equal
            text, place = text[shared], place[shared]
        return _by_bucket(text, place, buckets)

    return find


def _positions(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Texts and word positions of packed rows."""
    text, place = (np.concatenate([np.zeros(0, np.int64), *(_unpacked(row[name], row["n"]) for row in rows)])
                   for name in ("texts", "places"))
    return text, place


def _digests(size: int, buckets: int):
    """128-bit hashes of the words of a bucket's candidates. Only the first of
    equal ones goes on to be compared with other buckets; the others are known
    repeats and travel without a hash."""
    def digest(docs: pa.Table, candidates: pa.Table) -> pa.Table:
        text, place = _positions(candidates.to_pylist())
        row_of = {doc: row for row, doc in enumerate(docs["doc_id"].to_pylist())} if len(text) else {}
        texts, places, made = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], bytearray()
        for doc, at in _by_key(text):
            runs = np.unique(place[at])
            words = docs["text"][row_of[int(doc)]].as_py().encode("utf-8", "surrogatepass").split()
            line = b" ".join(words)
            edges = np.cumsum([0] + [len(word) + 1 for word in words])
            for low, high in zip(edges[runs].tolist(), (edges[runs + size] - 1).tolist()):
                made += blake2b(line[low:high], digest_size=16).digest()
            texts.append(np.full(len(runs), doc))
            places.append(runs)
        text, place = np.concatenate(texts), np.concatenate(places)
        keys = np.frombuffer(bytes(made), "<u8").reshape(-1, 2)
        order = np.lexsort((keys[:, 1], keys[:, 0]))
        task = (keys[:, 0] % U64(buckets)).astype(np.int64)
        again = order[1:][_equal_neighbours(keys, order)]
        task[again] = -1 - text[again] % buckets
        rows = [{"task": int(key), "texts": _packed(text[at]), "places": _packed(place[at]), "n": len(at),
                 "digests": keys[at].tobytes() if key >= 0 else b""} for key, at in _by_key(task)]
        return pa.Table.from_pylist(rows, pa.schema([("task", pa.int64()), ("texts", pa.binary()), ("places", pa.binary()),
                                                     ("n", pa.int64()), ("digests", pa.binary())]))

    return digest


def _repeats(buckets: int):
    """Repeated runs among candidates: all but the first of equal hashes."""
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        text, place = _positions(rows.to_dict("records"))
        if rows["task"].iloc[0] >= 0:
            keys = np.frombuffer(b"".join(rows["digests"]), "<u8").reshape(-1, 2)
            order = np.lexsort((place, text, keys[:, 1], keys[:, 0]))
            later = order[1:][_equal_neighbours(keys, order)]
            text, place = text[later], place[later]
        return _by_bucket(text, place, buckets)

    return find


def _prime_from(number: int) -> int:
    """Smallest prime from `number` on: ids in even steps still fill all buckets."""
    while any(number % low == 0 for low in range(2, math.isqrt(number) + 1)):
        number += 1
    return number


def _cut(size: int, schema: StructType):
    def cut(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        text, place = _positions(repeats.to_pylist())
        runs = {int(text[at[0]]): place[at] for _, at in _by_key(text)}
        kept, totals, removed = [], [], []
        for doc, value in zip(docs["doc_id"].to_pylist(), docs["text"]):
            data = (value.as_py() or "").encode("utf-8", "surrogatepass")
            if doc not in runs:
                kept.append(value.as_py())
                totals.append(len(data.split()))
                removed.append(0)
                continue
            starts = wordhash.word_bounds(np.frombuffer(data, np.uint8))[0]
            edges = np.bincount(runs[doc], minlength=len(starts) + 1) - np.bincount(
                np.minimum(runs[doc] + size, len(starts)), minlength=len(starts) + 1)
            gone = np.cumsum(edges)[:len(starts)] > 0
            turns = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            limits = np.append(starts, len(data))[turns]
            edge, parts = 0, []
            for low, high in zip(limits[::2], limits[1::2]):
                parts.append(data[edge:low])
                edge = high
            kept.append((b"".join(parts) + data[edge:]).decode("utf-8", "surrogatepass"))
            totals.append(len(starts))
            removed.append(int(gone.sum()))
        columns = {"text": pa.array(kept, pa.string()), "n_words": pa.array(totals, pa.int64()),
                   "n_removed": pa.array(removed, pa.int64())}
        return pa.table({f.name: columns[f.name] if f.name in columns else docs[f.name] for f in schema})

    return cut


def without_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """`docs` with every repeated run of `size` words cut out of `text`.

    A word goes if it lies in a run of `size` words that also starts earlier:
    in a text with a smaller doc_id, or earlier in the same text. All runs are
    judged on the texts as given. Words are separated by spaces and the ASCII
    control characters 9 to 13, and compared unchanged; what stands between
    kept words stays. n_words and n_removed (long) are added, or replaced if
    `docs` has them; other columns stay. Null texts stay null with no words.
    doc_id must be unique.

    Short labels only find candidates. Whether two runs are equal is decided
    by a 128-bit hash of their words, so different ones are taken for equal
    about once in 10^38 pairs.
    """
    texts = docs.select("doc_id", "text")
    slots = texts.mapInPandas(_histogram(size), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    weights = np.zeros(1 << SLOT_BITS, np.int64)
    for row in slots:
        weights[row["slot"]] = row["n"]
    division = Division(weights, GROUP_SUFFIXES)
    buckets = _prime_from(max(11, math.ceil(weights.sum() / GROUP_SUFFIXES)))
    # both uses of the dealt texts share one shuffle
    dealt = docs.groupBy(F.pmod("doc_id", F.lit(buckets)))
    candidates = (texts.mapInPandas(_suffixes(size, division, buckets), _SUFFIXES).groupBy("task")
                  .applyInPandas(_candidates(buckets), _PLACES))
    found = (dealt.cogroup(candidates.groupBy("bucket")).applyInArrow(_digests(size, buckets), _DIGESTS)
             .groupBy("task").applyInPandas(_repeats(buckets), _PLACES))
    added = [StructField("n_words", LongType()), StructField("n_removed", LongType())]
    schema = StructType([field for field in docs.schema if field.name not in ("n_words", "n_removed")] + added)
    return dealt.cogroup(found.groupBy("bucket")).applyInArrow(_cut(size, schema), schema)
