"""Fill-in-the-middle training texts.

A text is cut twice between its words, and its middle moves to the end, so that
a model which reads it in order learns to fill gaps. Marks show where each part
begins.

Texts are handled in batches of bytes. Every part moves as a whole, so a list of
where the displacement changes, summed up along the batch, gives each byte its
place in the output, and one scatter writes all outputs. The way back finds the
marks, works out the same displacements and gathers the bytes again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Order of the parts: as it was, prefix first, suffix first.
PLAIN, PSM, SPM = "plain", "psm", "spm"

_MARK = 3            # bytes of a mark
_BATCH = 1 << 22     # bytes of texts handled together
_STEP = 1 << 20      # bytes displaced at once, so that a very long text needs little more than its own size
_MADE = (T.StructType().add("units", T.LongType()).add("prefix_chars", T.LongType())
         .add("middle_chars", T.LongType()).add("output", T.BinaryType()))


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the key alone. A
    null key counts as an empty one."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _steps(edges: np.ndarray, starts: np.ndarray, forms: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Where the bytes of a batch stand in the outputs: (low, high, places of
    the bytes from low to high) for one step after another.

    `edges` has the begin of prefix, middle and suffix and the end of each text
    in the batch, `starts` the begin of each output."""
    prefix, middle, suffix = np.diff(edges).T
    marked = _MARK * (forms != PLAIN)
    shifts = np.stack([starts + marked + np.where(forms == SPM, suffix + _MARK, 0) - edges[:, 0],
                       starts + 3 * marked + prefix + suffix - edges[:, 1],
                       starts + marked + np.where(forms == PSM, prefix + _MARK, 0) - edges[:, 2]], 1).ravel()
    at, change = edges[:, :3].ravel(), np.diff(shifts, prepend=0)
    size, shift = int(edges[-1, 3]), 0
    for low in range(0, size, _STEP):
        high = min(low + _STEP, size)
        first, last = np.searchsorted(at, (low, high))
        moved = np.zeros(high - low, np.int64)
        np.add.at(moved, at[first:last] - low, change[first:last])
        moved[0] += shift
        moved = np.cumsum(moved)
        shift = int(moved[-1])
        yield low, high, moved + np.arange(low, high)


def _unit_ends(data: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Ends of all units in a batch. A unit is a word with the white space
    before it, or the white space that ends a text."""
    space = (data == 32) | (data >= 9) & (data <= 13)
    ends = ~space
    ends[:-1] &= space[1:]
    ends[limits[limits > 0] - 1] = True
    return np.flatnonzero(ends) + 1


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero(data & 0xC0 != 0x80))


def arrange(texts: list[bytes], cuts: np.ndarray, forms: np.ndarray) -> list[tuple[int, int, int, bytes]]:
    """Units, characters of the prefix and the middle, and the output of each
    UTF-8 text. `cuts` has two draws for each text; modulo the number of places
    between units, they say where the middle begins and ends."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes)
    units = _unit_ends(data, ends[sizes > 0]) if len(data) else np.zeros(0, int)
    first, last = np.searchsorted(units, ends - sizes, "right"), np.searchsorted(units, ends, "right")
    count = last - first
    edges = np.repeat(ends[:, None], 4, 1)
    edges[:, 0] -= sizes
    taken = np.sort(cuts % (count + 1)[:, None], 1)
    places = np.where(taken > 0, np.append(units, 0)[first[:, None] + taken - 1], edges[:, :1])
    edges[:, 1:3] = np.where((forms == PLAIN)[:, None], edges[:, 3:], places)
    lengths = sizes + 3 * _MARK * (forms != PLAIN)
    starts = np.cumsum(lengths) - lengths
    out = np.empty(int(lengths.sum()), np.uint8)
    for low, high, places in _steps(edges, starts, forms):
        out[places] = data[low:high]
    prefix, middle, suffix = np.diff(edges).T
    for form, order in ((PSM, ((PREFIX, 0 * prefix), (SUFFIX, prefix + _MARK))),
                        (SPM, ((SUFFIX, 0 * prefix), (PREFIX, suffix + _MARK)))):
        mine = forms == form
        for mark, offset in (*order, (MIDDLE, prefix + suffix + 2 * _MARK)):
            out[(starts + offset)[mine, None] + np.arange(_MARK)] = np.frombuffer(mark.encode(), np.uint8)
    return [(int(n), _characters(data[a:b]), _characters(data[b:c]), out[start:start + length].tobytes())
            for n, (a, b, c, _), start, length in zip(count, edges, starts, lengths)]


def restore(outputs: list[bytes], forms: np.ndarray) -> list[bytes]:
    """The texts that `arrange` got, from its outputs and their forms alone."""
    edges, starts, at, read = np.zeros((len(outputs), 4), int), np.zeros(len(outputs), int), 0, 0
    for row, (output, form) in enumerate(zip(outputs, forms)):
        prefix, middle, suffix = len(output), 0, 0
        if form != PLAIN:
            second = output.index((SUFFIX if form == PSM else PREFIX).encode(), _MARK)
            third = output.index(MIDDLE.encode(), second + _MARK)
            prefix, suffix = second - _MARK, third - second - _MARK
            middle = len(output) - third - _MARK
            if form == SPM:
                prefix, suffix = suffix, prefix
        edges[row], starts[row] = at + np.cumsum([0, prefix, middle, suffix]), read
        at, read = int(edges[row, 3]), read + len(output)
    data, text = np.frombuffer(b"".join(outputs), np.uint8), np.empty(at, np.uint8)
    for low, high, places in _steps(edges, starts, forms):
        text[low:high] = data[places]
    return [text[row[0]:row[3]].tobytes() for row in edges]


def _batches(values: pd.Series) -> Iterator[slice]:
    """Slices of whole rows that hold about _BATCH bytes, or one long text."""
    low = size = 0
    for at, value in enumerate(values):
        size += len(value)
        if size >= _BATCH:
            yield slice(low, at + 1)
            low, size = at + 1, 0
    if low < len(values):
        yield slice(low, len(values))


@F.pandas_udf(_MADE)
def _arranged(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, first, second, forms in parts:
        cuts, forms = np.stack([first, second], 1).astype(np.int64), forms.to_numpy(object)
        for part in _batches(texts):
            yield pd.DataFrame(arrange(texts[part].tolist(), cuts[part], forms[part]), columns=_MADE.names)


@F.pandas_udf(T.BinaryType())
def _restored(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for outputs, forms in parts:
        forms = forms.to_numpy(object)
        for part in _batches(outputs):
            yield pd.Series(restore(outputs[part].tolist(), forms[part]), dtype=object)


def form(text: Column, key: Column, seed: int = 42, moved: int = 50, suffix_first: int = 80) -> Column:
    """Order that the text's parts get: `moved` of 100 texts are rearranged,
    `suffix_first` of 100 of these with the suffix first. Empty and null texts
    and those that hold a mark already stay plain."""
    text, (_, _, third, fourth) = F.coalesce(text, F.lit("")), draws(key, seed)
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    return (F.when((text == "") | marked | (third % 100 >= moved), PLAIN)
            .when(fourth % 100 < suffix_first, SPM).otherwise(PSM))


def arranged(text: Column, form: Column, key: Column, seed: int = 42) -> Column:
    """struct(units, prefix_chars, middle_chars, output): the rearranged text as
    UTF-8, the number of its units and the characters of two of its parts, which
    mean nothing for plain texts. Rows with equal text and key are arranged
    alike. A null text counts as empty."""
    first, second, _, _ = draws(key, seed)
    return _arranged(F.coalesce(text, F.lit("")).cast("binary"), first, second, form)


def restored(output: Column, form: Column) -> Column:
    """The original text, as UTF-8, of an output and its form."""
    return _restored(output, form)
