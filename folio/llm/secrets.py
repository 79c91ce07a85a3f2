"""Secrets in texts: keys, tokens and passwords that must not reach a corpus.

Three patterns find what is written like a secret. A fourth kind finds the rest
by how badly a vocabulary of byte pairs fits it: words of any language, paths
and identifiers need few tokens, while random characters need one for every one
or two. Strings whose form says that they are no secret (digests, UUIDs,
numbers) are left out of that test.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Secrets by their form, with the part that counts and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

_ASSIGNED = ("password", "passwd", "secret", "token", "api")  # one of them stands in every assignment
_UNBROKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: MD5, SHA-1 and SHA-2 in hexadecimal or with their name in front, UUIDs, and plain numbers and dates.
_KNOWN = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                    r"|(?:md5|sha1|sha224|sha256|sha384|sha512)[-=][0-9a-z+/=]+"
                    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9_=+/-]+)", re.ASCII | re.IGNORECASE)
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PART = 400  # characters encoded at once, as the cost of a part grows faster than its length

#: Random letters and digits reach 1 to 2 characters a token, words and paths 2.4 and more.
CHARS_PER_TOKEN = 2.0


def load_ranks(path: str) -> dict[bytes, int]:
    """Tokens of a tiktoken vocabulary file with their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("secrets", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def _chars_per_token(text: str, tokens: tiktoken.Encoding) -> float:
    return len(text) / sum(len(tokens.encode_ordinary(text[at:at + _PART])) for at in range(0, len(text), _PART))


def find(text: str | None, tokens: tiktoken.Encoding, limit: float = CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, in code points and by start, then by
    the order of KINDS. Matches of one kind never overlap, those of several can;
    random strings inside another match are not named again. A null text has none."""
    text = text or ""
    found = []
    for kind, (pattern, part, least) in PATTERNS.items():
        if kind == "assign" and not any(word in text.lower() for word in _ASSIGNED):
            continue
        found += [(kind, *match.span()) for match in pattern.finditer(text) if len(match[part]) >= least]
    covered = sorted((start, end) for _, start, end in found)
    at = reached = 0
    for match in _UNBROKEN.finditer(text):
        while at < len(covered) and covered[at][0] < match.end():
            reached, at = max(reached, covered[at][1]), at + 1
        if (reached <= match.start() and not _KNOWN.fullmatch(match[0])
                and _chars_per_token(match[0], tokens) < limit):
            found.append((RANDOM, *match.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def finder(ranks: dict[bytes, int], limit: float = CHARS_PER_TOKEN) -> Callable[[Column], Column]:
    """A column function that lists the secrets of each whole text as
    array<struct(kind, start, end)>. Null and empty texts give an empty list."""
    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def secrets(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = encoding(ranks)
        for texts in parts:
            yield pd.Series([[dict(zip(("kind", "start", "end"), span)) for span in find(text, tokens, limit)]
                             for text in texts], dtype=object)

    return secrets


def listed(spans: Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
