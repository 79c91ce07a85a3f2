"""Subword encoding and decoding with a SentencePiece BPE vocabulary.

A batch of texts is encoded at once. It is cut between characters that stand
side by side in no piece, so no piece ever spans a cut, and equal stretches are
told by a 64-bit hash and encoded once. The new ones are laid end to end and
indexed by a suffix array, in which a binary search for every vocabulary piece
gives all places where the piece occurs. Each occurrence is an edge from
its start to its end. Edges are sorted by end position and relaxed in that
order, for all stretches together: an edge survives if the piece may follow the
one that ends at its start. In byte-pair encoding exactly one edge survives at
every position, and the surviving edges back from a stretch's end are its pieces.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from folio.llm.wordhash import hash_words, mix

SPACE = "\u2581"        # stands for a space inside pieces
_BATCH = 1 << 19        # characters encoded at once
_UNKNOWN = -1
#: Encoded stretches that an encoder remembers before it starts afresh.
REMEMBERED = 200_000
_CHARACTERS = 0x110000
_HASH_VALUE = mix(np.arange(1, _CHARACTERS + 1, dtype=np.uint64))   # of every character


def _ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... (count[0] numbers), then those of begin[1], and so on."""
    ends = np.cumsum(count)
    return np.arange(count.sum()) + np.repeat(begin - ends + count, count)


@dataclass
class Vocabulary:
    """Pieces with their ids and merge ranks (a lower rank merges first)."""

    ids: dict[str, int]
    ranks: dict[str, float]
    bytes_from: int                       # id of byte 0; the other 255 follow
    size: int
    #: For pieces met so far: what `_edge` found at their left and right end.
    edges: dict[tuple[str, bool], list[tuple[str, float, float]]] = field(default_factory=dict)
    bytes_of: list[bytes] = field(default_factory=list)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a BPE model with byte fallback. Only its vocabulary is used."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        ids = {model.id_to_piece(i): i for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in ids):
            raise ValueError("pieces that span words are not supported")
        ranks = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        return cls(ids, ranks, next(i for i in every if model.is_byte(i)), len(every))

    def spelled(self) -> list[bytes]:
        """UTF-8 bytes of every id; none for ids that stand for no text."""
        if not self.bytes_of:
            self.bytes_of = [b""] * self.size
            for piece, number in self.ids.items():
                self.bytes_of[number] = piece.replace(SPACE, " ").encode()
            for byte in range(256):
                self.bytes_of[self.bytes_from + byte] = bytes([byte])
        return self.bytes_of

    def halves(self, piece: str) -> tuple[str, str]:
        """The two parts that byte-pair encoding merges last into `piece`."""
        parts = list(piece)
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _edge(self, piece: str, right: bool) -> list[tuple[str, float, float]]:
        """Every part that stands at one end of `piece` while it is merged, with
        the ranks at which it appears and is merged into the next."""
        found = self.edges.get((piece, right))
        if found is None:
            if len(piece) == 1:
                found = [(piece, -np.inf, np.inf)]
            else:
                inner = self._edge(self.halves(piece)[right], right)
                made = max(self.ranks[piece], inner[-1][1])
                found = [*inner[:-1], (*inner[-1][:2], made), (piece, made, np.inf)]
            self.edges[piece, right] = found
        return found

    def apart(self, before: str, after: str) -> bool:
        """Whether byte-pair encoding of before + after gives these two pieces:
        no part at the end of one may merge with a part at the start of the
        other while both exist. Of equal ranks the leftmost pair merges first."""
        for left, left_made, left_gone in self._edge(before, True):
            for right, right_made, right_gone in self._edge(after, False):
                rank = self.ranks.get(left + right)
                if rank is not None:
                    start = max(left_made, right_made)
                    when = max(start, rank)
                    if when < left_gone and (when < right_gone or start < when == right_gone):
                        return False
        return True

    def __getstate__(self) -> dict:
        return vars(self) | {"edges": {}, "bytes_of": []}


class Encoder:
    """Encodes batches of texts; what it learns about pairs serves later batches."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces = sorted(vocabulary.ids)
        self.names = dict(map(reversed, vocabulary.ids.items()))
        self.width = max(map(len, self.pieces), default=1)
        #: first and last text of full width that starts with each piece
        self.low = np.array(self.pieces, f"<U{self.width}")
        self.high = np.array([x.ljust(self.width, "\U0010ffff") for x in self.pieces], f"<U{self.width}")
        self.lengths = np.array([len(x) for x in self.pieces], np.int64)
        self.numbers = np.array([vocabulary.ids[x] for x in self.pieces], np.int64)
        self.pairs: dict[int, bool] = {}    # whether two pieces stay apart
        longer = [x for x in self.pieces if len(x) > 1]
        joined = sorted(set("".join(longer)))
        self.kinds = np.zeros(_CHARACTERS, np.int32)    # 0: stands alone
        self.kinds[[ord(x) for x in joined]] = range(1, len(joined) + 1)
        self.neighbours = np.zeros((len(joined) + 1, len(joined) + 1), bool)
        for x in {piece[at:at + 2] for piece in longer for at in range(len(piece) - 1)}:
            self.neighbours[self.kinds[ord(x[0])], self.kinds[ord(x[1])]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}     # number of a stretch by its hash
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; none for a null or empty one."""
        if len(self.known) > REMEMBERED:
            self._forget()
        marked = [SPACE + text.replace(" ", SPACE) if text else "" for text in texts]
        limits = np.cumsum([0, *map(len, marked)])
        codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4")
        if not len(codes):
            return [np.zeros(0, np.int32) for _ in texts]
        kinds = self.kinds[codes]
        cut = np.append(True, ~self.neighbours[kinds[:-1], kinds[1:]])
        cut[limits[limits < len(codes)]] = True
        begin = np.flatnonzero(cut)
        end = np.append(begin[1:], len(codes))
        hashes, first, place = np.unique(hash_words(codes, begin, end, _HASH_VALUE), return_index=True, return_inverse=True)
        before = len(self.known)
        numbers = np.array([self.known.setdefault(value, len(self.known)) for value in hashes.tolist()])
        fresh = first[numbers >= before]
        ids, starts = self._encode_stretches(codes, begin[fresh], (end - begin)[fresh])
        self.ids = np.append(self.ids, ids)
        self.starts = np.append(self.starts, starts[1:] + self.starts[-1])
        chosen = numbers[place]
        count = np.diff(self.starts)[chosen]
        ends = np.append(0, np.cumsum(count))[np.searchsorted(begin, limits)]
        return np.split(self.ids[_ranges(self.starts[chosen], count)], ends[1:-1])

    def _edges(self, codes: np.ndarray, joints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every occurrence of a piece, and of every
        character without a piece. `joints` are the places between stretches."""
        padded = np.append(codes, np.zeros(self.width, np.uint32))
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, self.width)[:len(codes)]
        suffixes = np.ascontiguousarray(suffixes).view(f"<U{self.width}")[:, 0]
        order = np.argsort(suffixes, kind="stable")
        ordered = suffixes[order]
        low = np.searchsorted(ordered, self.low)
        count = np.searchsorted(ordered, self.high, "right") - low
        starts = order[_ranges(low, count)]
        lengths, ids = np.repeat(self.lengths, count), np.repeat(self.numbers, count)
        known = np.zeros(len(codes), bool)
        known[starts[lengths == 1]] = True
        known[joints] = True
        other = np.flatnonzero(~known)
        return (np.append(starts, other), np.append(lengths, np.ones(len(other), np.int64)),
                np.append(ids, np.full(len(other), _UNKNOWN)))

    def _may_follow(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether two neighbouring pieces stay apart in byte-pair encoding."""
        result = (before == _UNKNOWN) | (after == _UNKNOWN)
        both = np.flatnonzero(~result)
        pairs, place = np.unique(before[both] * self.vocabulary.size + after[both], return_inverse=True)
        known = self.pairs
        for pair in pairs.tolist():
            if pair not in known:
                known[pair] = self.vocabulary.apart(*(self.names[x] for x in divmod(pair, self.vocabulary.size)))
        result[both] = np.array([known[pair] for pair in pairs.tolist()], bool)[place]
        return result

    def _encode_stretches(self, text: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all given stretches in a row, and where each one's begin."""
        if not len(begin):
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        first = np.cumsum(sizes + 1) - sizes - 1
        codes = np.zeros(first[-1] + sizes[-1], np.uint32)
        codes[_ranges(first, sizes)] = text[_ranges(begin, sizes)]
        starts, lengths, ids = self._edges(codes, (first + sizes)[:-1])
        owner = np.searchsorted(first, starts, "right") - 1
        ends = starts + lengths
        depth = ends - first[owner]
        order = np.argsort(depth, kind="stable")
        last, size = np.full(len(codes) + 2, -2), np.zeros(len(codes) + 2, np.int64)  # piece that ends at a position
        count = len(begin)
        for edges in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            begin = starts[edges]
            fits = begin == first[owner[edges]]
            inner = np.flatnonzero(~fits)
            before = last[begin[inner]]
            inner, before = inner[before != -2], before[before != -2]
            fits[inner] = self._may_follow(before, ids[edges[inner]])
            edges = edges[fits]
            last[ends[edges]], size[ends[edges]] = ids[edges], lengths[edges]
        # walk back from the end of every stretch, all at once
        at, alive, steps = first + sizes, np.arange(count), []
        while len(alive):
            steps.append((alive, at[alive]))
            at[alive] -= size[at[alive]]
            alive = alive[at[alive] > first[alive]]
        owner, place = (np.concatenate(x) for x in zip(*steps))
        order = np.argsort(place)
        return self._with_bytes(last[place[order]], owner[order], codes[place[order] - 1], count)

    def _with_bytes(self, ids: np.ndarray, owner: np.ndarray, codes: np.ndarray, stretches: int):
        """Replace characters without a piece by their UTF-8 bytes."""
        spelled = {at: np.frombuffer(chr(codes[at]).encode("utf-8", "replace"), np.uint8) for at in np.flatnonzero(ids == _UNKNOWN)}
        count = np.ones(len(ids), np.int64)
        for at, data in spelled.items():
            count[at] = len(data)
        result, begin = np.repeat(ids, count), np.cumsum(count) - count
        for at, data in spelled.items():
            result[begin[at]:begin[at] + len(data)] = self.vocabulary.bytes_from + data.astype(np.int64)
        sizes = np.bincount(np.repeat(owner, count), minlength=stretches)
        return result.astype(np.int32), np.append(0, np.cumsum(sizes))


def decode(vocabulary: Vocabulary, texts: list[np.ndarray | None]) -> list[str | None]:
    """Texts of lists of piece ids. Ids that stand for no text are left out,
    and bytes that are not UTF-8 become the replacement character."""
    spelled = vocabulary.spelled()
    return [None if ids is None else b"".join(map(spelled.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")
            for ids in texts]


def _batches(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Consecutive texts of about _BATCH characters, at least one."""
    sizes = np.cumsum([len(text or "") for text in texts])
    first = 0
    while first < len(texts):
        base = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, base + _BATCH)))
        yield texts[first:last]
        first = last


def encoder(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """A column function from whole texts to lists of piece ids."""
    @F.pandas_udf("array<int>")
    def encode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = Encoder(vocabulary)
        for texts in parts:
            for batch in _batches(texts.tolist()):
                yield pd.Series(machine.encode(batch), dtype=object)

    return encode


def checked_encoder(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """A column function that gives each whole text struct(pieces, restored):
    its piece ids, and whether they decode to the same text again. A null text
    counts as empty."""
    @F.pandas_udf("pieces array<int>, restored boolean")
    def encode(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        machine = Encoder(vocabulary)
        for texts in parts:
            for batch in _batches(texts.tolist()):
                found = machine.encode(batch)
                same = [made == (text or "") for made, text in zip(decode(vocabulary, found), batch)]
                yield pd.DataFrame({"pieces": pd.Series(found, dtype=object), "restored": same})

    return encode


def decoder(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """A column function from lists of piece ids to texts."""
    @F.pandas_udf("string")
    def restore(lists: pd.Series) -> pd.Series:
        return pd.Series(decode(vocabulary, lists.tolist()), dtype=object)

    return restore
