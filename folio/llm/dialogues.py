"""Cheapest repair of conversations whose turns don't alternate.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn. Turns that are blank, repeated, cut off or out of order are
mended by edits with a cost each: keep a turn, give it another role, delete it,
or insert an empty one.

The edits form a lattice: one column of states for every turn, where the state
is the role that came last. An auction finds the cheapest way through it. Every
state has a price, which never exceeds the cost from there to the end. A path
goes from a state to the one that looks cheapest by cost plus price; where even
that costs more than the state's own price, the price rises and the path takes
a step back. Once the path arrives, the prices along it are exact. An edit that
costs just the difference of the prices on both its sides lies on a cheapest
way, so following such edits by their initials gives the first audit in
alphabetical order.

Long conversations are cut into blocks of turns. Each block is priced for every
state it may end in, the prices at the borders are put together for each
conversation, and then every block is traced on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.ranking import positions_within
from folio.session import shared_dir

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
CUT_OFF = 5  # for every turn that stays though its text breaks off

BLOCK = 1024  # turns priced together
_WHITE = " \t\n\v\f\r"

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = range(4)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # the state after a turn with the role that is due
#: Cost and edits that end a conversation from each state.
_FINISH = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))
#: More than the costs to the end can differ between two states: from any state,
#: two inserted turns and a deleted one lead to what any other can do.
_APART = 2 * INSERT + 2 * DELETE + CUT_OFF


@lru_cache(maxsize=None)
def _edits(code: str, state: int) -> tuple[tuple[str, int, int], ...]:
    """(initial, cost, next state) of the edits of one turn, by initial. Codes
    are s, u, a for the role and o for others, in upper case for texts that
    break off, and x for turns that must go."""
    edits = [("D", DELETE, state)]
    if code != "x":
        extra = CUT_OFF if code.isupper() else 0
        if code.lower() == "s" and state == _START:
            edits.append(("K", KEEP + extra, _SYSTEM))
        elif code.lower() == _ROLES[_NEXT[state]][0]:
            edits.append(("K", KEEP + extra, _NEXT[state]))
        edits.append(("R", REROLE + extra, _NEXT[state]))
    return tuple(edits)


def prices(codes: str, ends: tuple[int, ...]) -> list[list[int]]:
    """Least cost from every state before each turn to the end of the block,
    where the states cost `ends` more. Columns are settled from the last to the
    first, so a path ends as soon as it enters the next column."""
    columns = [list(ends)]
    for code in reversed(codes):
        following = columns[-1]
        column, settled = [min(following)] * 4, [False] * 4
        for origin in _STATES:
            path = [origin]
            while not settled[path[-1]]:
                state = path[-1]
                onward = min(cost + following[to] for _, cost, to in _edits(code, state))
                inserted = INSERT + column[_NEXT[state]]
                if column[state] < min(onward, inserted):
                    column[state] = min(onward, inserted)
                    if len(path) > 1:
                        path.pop()
                elif onward <= inserted:
                    break
                else:
                    path.append(_NEXT[state])
            for state in path:
                settled[state] = True
        columns.append(column)
    return columns[::-1]


def _trace(codes: str, columns: list[list[int]], state: int) -> tuple[str, int]:
    """Initials of the cheapest edits from a state on, the first in alphabetical
    order, and the state they end in."""
    initials = []
    for at, code in enumerate(codes):
        while True:
            tight = [(initial, to, True) for initial, cost, to in _edits(code, state)
                     if columns[at][state] == cost + columns[at + 1][to]]
            if columns[at][state] == INSERT + columns[at][_NEXT[state]]:
                tight.append(("I", _NEXT[state], False))
            initial, state, onward = min(tight)
            initials.append(initial)
            if onward:
                break
    return "".join(initials), state


@lru_cache(maxsize=1 << 14)
def _links(codes: str) -> list[int]:
    """Least cost from each state before a block to each state after it, one row
    for each state after it. Ways that cost _APART more than another are not
    told apart from it, as they are never taken."""
    return [cost for end in _STATES
            for cost in prices(codes, tuple(0 if state == end else _APART for state in _STATES))[0]]


@lru_cache(maxsize=1 << 14)
def _plans(codes: str, ends: tuple[int, ...]) -> list[tuple[str, int]]:
    columns = prices(codes, ends)
    return [_trace(codes, columns, state) for state in _STATES]


def _with_copies(initials: str, copies: list[int]) -> str:
    """The audit with the deletions of each turn's further copies after it."""
    if max(copies) == 1:
        return initials
    left = iter(copies)
    return "".join(initial if initial == "I" else initial + "D" * (next(left) - 1) for initial in initials)


def _block_links(codes: pd.Series) -> pd.Series:
    return codes.map(_links)


def _borders(links: pd.Series) -> pd.DataFrame:
    """Least cost of each conversation, and the costs from each state after each
    of its blocks to its end, less the least of them."""
    costs, borders = [], []
    for blocks in links:
        ends, cost, found = [cost for cost, _ in _FINISH], 0, []
        for link in reversed(blocks):
            found.append(ends)
            ends = [min(int(link[4 * to + state]) + ends[to] for to in _STATES) for state in _STATES]
            least = min(ends)
            cost, ends = cost + least, [end - least for end in ends]
        costs.append(cost + ends[_START])
        borders.append(found[::-1])
    return pd.DataFrame({"cost": costs, "ends": borders})


def _block_plans(codes: pd.Series, copies: pd.Series, ends: pd.Series) -> pd.Series:
    return pd.Series([[{"initials": initials, "audit": _with_copies(initials, number), "state": state}
                       for initials, state in _plans(code, tuple(end))]
                      for code, number, end in zip(codes, copies, ends)], dtype=object)


def _chosen(plans: pd.Series) -> pd.Series:
    """The plan of each block that begins where the one before it ends."""
    def of_one(blocks) -> list[dict]:
        state, found = _START, []
        for plan in blocks:
            found.append({"initials": plan[state]["initials"], "audit": plan[state]["audit"], "state": state})
            state = plan[state]["state"]
        for part in ("initials", "audit"):
            found[-1][part] += _FINISH[state][1]
        return found
    return pd.Series(list(map(of_one, plans)), dtype=object)


def _staying(codes: pd.Series, initials: pd.Series, states: pd.Series) -> pd.Series:
    """(number in the block or null, new role or null) of every turn that a block
    has after its edits."""
    def of_one(code: str, edits: str, state: int) -> list[dict]:
        found, at = [], 0
        for initial in edits:
            if initial == "I":
                found.append({"at": None, "role": _ROLES[_NEXT[state]]})
                state = _NEXT[state]
                continue
            if initial != "D":
                found.append({"at": at, "role": _ROLES[_NEXT[state]] if initial == "R" else None})
            state = next(to for name, _, to in _edits(code[at], state) if name == initial)
            at += 1
        return found
    return pd.Series(list(map(of_one, codes, initials, states)), dtype=object)


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def _placed_turns(conversations: DataFrame) -> DataFrame:
    """Distinct turns without their texts, numbered in each conversation, with
    `_copies` of each, its `_initial` and its `_code` for the lattice."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    shown = F.rtrim(text, F.lit(_WHITE))
    fault = F.when(shown == "", "blank").when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "cut off").otherwise("")
    rows = conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), F.left(text, F.lit(40)).alias("_begin"), _text_key(text).alias("_text"),
        fault.alias("_fault"))
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    placed = positions_within(distinct, ["conv_id"], [F.col("turn").asc_nulls_first(), "role", "_begin", "_text"], "_place")
    first = (placed.groupBy("conv_id", "role", "_text").agg(F.min("_place").alias("_place"))
             .select("conv_id", "_place", F.lit(True).alias("_first")))
    initial = F.left("role", F.lit(1))
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    fault = F.when((F.col("_fault") != "blank") & F.col("_first").isNull(), "repeated").otherwise(F.col("_fault"))
    return (placed.join(first, ["conv_id", "_place"], "left").withColumn("_fault", fault)
            .select("conv_id", "_place", "turn", "role", "_text", "_copies", "_fault", code.alias("_initial"),
                    F.when(F.col("_fault").isin("blank", "repeated"), "x").when(F.col("_fault") == "cut off", F.upper(code))
                    .otherwise(code).alias("_code")))


def _in_order(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns)))


def _joined(rows: str, part: str) -> Column:
    return F.array_join(F.transform(rows, lambda row: row[part]), "")


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and the conversations repaired.

    `conversations` has the columns conv_id, turn, role and text; others are
    ignored. Turns follow each other by turn, nulls first, then by role and text.
    Roles count by their initial; null roles and texts are empty. Rows without a
    conv_id belong to no conversation and are left out.

    The report has one row for each conv_id: `gaps` (turn numbers missing between
    the first and the last), turns that are `blank`, `duplicate` (role and text
    were there before) or `truncated` (the text doesn't end a sentence), each
    counted for its first fault, `illegal` (neighbours whose roles don't follow
    each other), the least `cost`, and its `audit`: the initials of the edits.

    The repaired turns have conv_id, position (rising, with gaps), role and text.
    """
    shared_dir(conversations.sparkSession)
    turns = _placed_turns(conversations).checkpoint()
    size = lambda fault: F.sum(F.when(F.col("_fault") == fault, F.col("_copies")).otherwise(0))
    blocks = (turns.groupBy("conv_id", F.floor((F.col("_place") - 1) / BLOCK).cast("int").alias("_block"))
              .agg(_in_order("_place", "_code", "_initial", "_copies").alias("_rows"))
              .select("conv_id", "_block", _joined("_rows", "_code").alias("_codes"),
                      _joined("_rows", "_initial").alias("_initials"),
                      F.transform("_rows", lambda row: row["_copies"]).alias("_copies")).checkpoint())
    links = F.pandas_udf(_block_links, "array<int>")
    borders = F.pandas_udf(_borders, "cost long, ends array<array<int>>")
    # The initials at both ends of each block, so that neighbours across a border stand together.
    edges = F.concat(F.left("_initials", F.lit(1)), F.lit(","), F.right("_initials", F.lit(1)))
    legal = lambda initials: F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    priced = (blocks.select("conv_id", "_block", links("_codes").alias("_links"), legal(F.col("_initials")).alias("_legal"),
                            edges.alias("_edges"))
              .groupBy("conv_id").agg(_in_order("_block", "_links", "_edges").alias("_blocks"), F.sum("_legal").alias("_legal"))
              .select("conv_id", borders(F.transform("_blocks", lambda row: row["_links"])).alias("_priced"),
                      (F.col("_legal") + legal(_joined("_blocks", "_edges"))).alias("_legal")))
    plans = F.pandas_udf(_block_plans, "array<struct<initials: string, audit: string, state: int>>")
    chosen = F.pandas_udf(_chosen, "array<struct<initials: string, audit: string, state: int>>")
    priced = priced.checkpoint()
    ends = priced.select("conv_id", F.posexplode("_priced.ends").alias("_block", "_ends"))
    edited = (blocks.join(ends, ["conv_id", "_block"])
              .select("conv_id", "_block", plans("_codes", "_copies", "_ends").alias("_plans"))
              .groupBy("conv_id").agg(_in_order("_block", "_plans").alias("_blocks"))
              .select("conv_id", chosen(F.transform("_blocks", lambda row: row["_plans"])).alias("_edits")).checkpoint())
    further = F.col("_copies") - 1
    counted = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        size("blank").alias("blank"),
        (size("repeated") + F.sum(F.when(F.col("_fault").isin("", "cut off"), further).otherwise(0))).alias("duplicate"),
        F.count_if(F.col("_fault") == "cut off").alias("truncated"),
        F.sum("_copies").alias("_turns"), (DELETE * F.sum(further)).alias("_further"))
    report = (counted.join(priced, "conv_id").join(edited, "conv_id")
              .select("conv_id", "gaps", "blank", "duplicate", "truncated",
                      (F.col("_turns") - 1 - F.col("_legal")).alias("illegal"),
                      (F.col("_priced.cost") + F.col("_further")).alias("cost"), _joined("_edits", "audit").alias("audit")))
    return report, _repaired_turns(conversations, turns, blocks, edited)


def _repaired_turns(conversations: DataFrame, turns: DataFrame, blocks: DataFrame, edited: DataFrame) -> DataFrame:
    staying = F.pandas_udf(_staying, "array<struct<at: int, role: string>>")
    left = (edited.select("conv_id", F.posexplode("_edits").alias("_block", "_edit")).join(blocks, ["conv_id", "_block"])
            .select("conv_id", "_block", F.posexplode(staying("_codes", "_edit.initials", "_edit.state")).alias("_n", "_turn"))
            .select("conv_id", (F.col("_block").cast("long") * (4 * BLOCK) + F.col("_n")).alias("position"),
                    F.col("_turn.role").alias("_role"), (F.col("_block") * BLOCK + F.col("_turn.at") + 1).alias("_place")))
    turn = F.coalesce(F.col("turn").cast("string"), F.lit("")).alias("_turn")
    key = ["conv_id", "_turn", "role", "_text"]
    texts = (conversations.select("conv_id", turn, F.coalesce("role", F.lit("")).alias("role"),
                                  F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("_text", _text_key(F.col("text"))).dropDuplicates(key))
    kept = (left.filter(F.col("_place").isNotNull())
            .join(turns.select("conv_id", "_place", turn, "role", "_text"), ["conv_id", "_place"]).join(texts, key)
            .select("conv_id", "position", F.coalesce("_role", "role").alias("role"), "text"))
    inserted = left.filter(F.col("_place").isNull()).select("conv_id", "position", F.col("_role").alias("role"),
                                                            F.lit("").alias("text"))
    return kept.unionByName(inserted)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation written as lines of role:text. The
    turns of a conversation pass through one task in order, a batch at a time, as
    a digest can't be put together from parts."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = made = None
        for rows in batches:
            done = []
            for conversation, role, text in zip(rows["conv_id"], rows["role"], rows["text"]):
                if made is None or conversation != current:
                    if made:
                        done.append((current, made.hexdigest()))
                    current, made = conversation, hashlib.sha256()
                else:
                    made.update(b"\n")
                made.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if made:
            yield pd.DataFrame([(current, made.hexdigest())], columns=["conv_id", "sha256"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return (turns.select("conv_id", "position", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "position").mapInPandas(digest, f"conv_id {kind}, sha256 string"))
