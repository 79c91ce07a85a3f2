"""Exact rounding and stable pseudo-random amounts.

``py_round`` reproduces Python's ``round(x, n)`` for doubles: the exact binary
value of ``x`` is rounded to ``n`` decimal places, halves going to the even
neighbour. ``x * 10**n`` is computed as an exact sum of two doubles (Dekker's
product), so the halfway test sees the true value rather than a rounded one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def _split(a: Column) -> tuple[Column, Column]:
    c = a * F.lit(_SPLITTER)
    hi = c - (c - a)
    return hi, a - hi


def py_round(x: Column, places: int) -> Column:
    """Round a double the way Python's round(x, places) does."""
    scale = float(10 ** places)
    # Veltkamp split of the constant, done in Python on exact doubles.
    c = _SPLITTER * scale
    b_hi = c - (c - scale)
    b_lo = scale - b_hi
    a_hi, a_lo = _split(x)
    p = x * F.lit(scale)
    err = ((a_hi * F.lit(b_hi) - p) + a_hi * F.lit(b_lo) + a_lo * F.lit(b_hi)) + a_lo * F.lit(b_lo)
    q = F.floor(p).cast("double")
    frac = p - q
    up = (frac > 0.5) | ((frac == 0.5) & ((err > 0) | ((err == 0) & (F.pmod(q, F.lit(2.0)) == 1.0))))
    rounded = F.when(up, q + 1.0).otherwise(q) / F.lit(scale)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(rounded)


def mean_rating(total: Column, count: Column) -> Column:
    """Mean of integer ratings as a double; NULL for an empty group."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def rating_average(total: Column, count: Column) -> Column:
    """Mean rating rounded to 2 places as Python's round() does."""
    return py_round(mean_rating(total, count), 2)


def jitter_cents(seed: str, rule: str, key: Column, low_cents: int, span: int) -> Column:
    """A repeatable amount in [low, low + span) cents as decimal(12,2).

    Derived from md5(seed:rule:key), so retries and re-runs give the same
    value for the same key while values stay spread out.
    """
    digest = F.md5(F.concat_ws(":", F.lit(seed), F.lit(rule), key.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % span
    return ((bucket + low_cents).cast("decimal(14,0)") / 100).cast("decimal(12,2)")
