"""Repair of conversations against a search that tries every edit. All chat
turns are made up and damaged on purpose."""

import hashlib
import heapq
import random
import re

import pytest

from folio.llm import dialogues

RNG = random.Random(17)
SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns, faults):
    """(cost, audit, repaired lines) by trying edits in order of cost and initials."""
    waiting, done = [(0, "", 0, "", ())], set()
    while waiting:
        cost, audit, at, roles, lines = heapq.heappop(waiting)
        if (at, roles[-1:], bool(roles)) in done:
            continue
        done.add((at, roles[-1:], bool(roles)))
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, list(lines)
        steps = [(5, "I", at, role, ":") for role in ("user", "assistant")]
        if at < len(turns):
            role, text = turns[at]
            steps.append((2, "D", at + 1, "", ""))
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 if faults[at] == "truncated" else 0
                steps.append((extra, "K", at + 1, role, ":" + text))
                steps += [(1 + extra, "R", at + 1, new, ":" + text) for new in ("user", "assistant")]
        for more, initial, then, role, line in steps:
            now = roles + (role[:1] or "?") if line else roles
            if any(SOUND.fullmatch(now + rest) for rest in ("", "a", "ua")):
                heapq.heappush(waiting, (cost + more, audit + initial, then, now, lines + ((role + line,) if line else ())))


def expected(rows):
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        shown = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    cost, audit, lines = cheapest([row[1:] for row in rows], faults)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit), lines


def invented(size):
    texts = ["Yes.", "No!", "Why?  ", "well", " \n", "", None, "so it", "Go on.", "Ends. here"] + [f"Turn {i}." for i in range(30)]
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None]
    regular = RNG.random() < 0.5
    return [(RNG.choice([i, i, i, i, i + 3, None]), ("user", "assistant")[i % 2] if regular and RNG.random() < 0.8 else RNG.choice(roles),
             RNG.choice(texts)) for i in range(size)]


@pytest.mark.parametrize("block", [1024, 3])
def test_repairs_equal_a_full_search(spark, monkeypatch, block):
    monkeypatch.setattr(dialogues, "BLOCK", block)
    talks = {i: invented(RNG.randrange(1, 14)) for i in range(250)}
    talks[900] = [(5, "user", "Same words.")] * 40 + [(6, "assistant", "Once.")]
    talks[901] = [(None, None, None)] * 3
    talks[902] = [(i, ("user", "assistant")[i % 2], f"Part {i}.") for i in range(60)]
    rows = [(key, *row, 1) for key, talk in talks.items() for row in talk] + [(None, 1, "user", "Belongs nowhere.", 1)]
    RNG.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position int")
    report, repaired = dialogues.repair(frame)
    digests = dict(map(tuple, dialogues.transcript_digests(repaired).collect()))
    lines = {}
    for row in sorted(repaired.collect()):
        lines.setdefault(row["conv_id"], []).append(f"{row['role']}:{row['text']}")
    found = {row["conv_id"]: tuple(row)[1:] for row in report.collect()}
    assert set(found) == set(talks)
    for key, talk in talks.items():
        wanted, transcript = expected(talk)
        assert found[key] == wanted, (key, talk)
        assert lines.get(key, []) == transcript
        assert digests.get(key) == (hashlib.sha256("\n".join(transcript).encode()).hexdigest() if transcript else None)


def test_no_conversations(spark):
    report, repaired = dialogues.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == dialogues.transcript_digests(repaired).count() == 0


def test_prices_of_a_long_block_are_found_in_linear_time():
    codes = "uaUxsoAu" * 20_000
    assert dialogues.prices(codes, (0, 10, 5, 0))[0][0] > 0
