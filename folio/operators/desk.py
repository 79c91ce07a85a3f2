"""Desk checkouts and returns under the one-open-loan-per-book rule.

The rule is sequential per book: a checkout is accepted only while the book
has no open loan, and a return of an open loan frees it. ``judge_events``
restates that walk with joins, windows and pointer doubling, so no book's
events are ever held by one task; the batch job and each micro-batch of the
streaming job use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions.dates import utc_day
from folio.functions.ranking import next_marked
from folio.operators.integrity import ON_LOAN
from folio.session import shared_dir
from folio.sources.schemas import SCHEMAS

DECISION_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("loan_id", T.LongType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("student_id", T.LongType()),
    T.StructField("librarian_id", T.LongType()),
    T.StructField("due_on", T.DateType()),
    T.StructField("event_at", T.TimestampType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reject_reason", T.StringType()),
])

EVENT_COLUMNS = [f.name for f in DECISION_SCHEMA.fields[:8]]

# Event id standing for "never": a book whose stored loan is never returned.
_NEVER = (1 << 63) - 1


def judge_events(events: DataFrame, loans: DataFrame) -> DataFrame:
    """Decisions for a batch of desk events against the stored loans, as
    walking each book's events in event-id order would make them, computed
    without holding any book's events in one task.

    Per book the walk decomposes:

    * a stored open loan closes at its first return; the book is blocked
      until the last of them closes (``_t0``), for good if one never does;
    * after that, the first checkout is accepted; an accepted checkout
      closes at the first return of its loan after it, and the next
      accepted checkout is the first checkout after that return.

    So each checkout after ``_t0`` points to the checkout that would be
    accepted next, and the accepted ones are the chain from the book's
    first such checkout. The chain is found by pointer doubling: rounds of
    equi-joins, as many as the logarithm of the longest chain.
    """
    spark = events.sparkSession
    shared_dir(spark)
    ev = events.select(*EVENT_COLUMNS).dropDuplicates(["event_id"]) \
        .withColumn("_out", F.coalesce(F.col("kind") == "checkout", F.lit(False))).checkpoint()
    checkouts = ev.filter("_out")
    returns = ev.filter(~F.col("_out"))
    key = [F.col("book_id"), F.col("loan_id")]

    # Stored open loans: each closes at the first return naming it.
    first_return = returns.groupBy(*key).agg(F.min("event_id").alias("_closed_at"))
    stored = loans.filter(F.col("returned_on").isNull()).select("book_id", "loan_id").distinct()
    s, f = stored.alias("s"), first_return.alias("f")
    stored_close = s.join(f, F.col("s.book_id").eqNullSafe(F.col("f.book_id"))
                          & F.col("s.loan_id").eqNullSafe(F.col("f.loan_id")), "left") \
        .select("s.book_id", "f._closed_at")
    blocked = stored_close.groupBy("book_id").agg(
        F.when(F.count_if(F.col("_closed_at").isNull()) > 0, F.lit(_NEVER))
        .otherwise(F.max("_closed_at")).alias("_t0"))
    stored_returns = stored_close.filter(F.col("_closed_at").isNotNull()).select(F.col("_closed_at").alias("event_id"))

    # The first return of each checkout's loan after it, looked up over a
    # range-partitioned order, so a much-repeated (book, loan) pair is split.
    pairs = ev.select("book_id", "loan_id", "event_id", "_out", F.struct(*key).alias("_pair"))
    closes = next_marked(pairs, "_pair", "event_id", ~F.col("_out"), "_closes") \
        .filter("_out").drop("_out", "_pair")
    b = blocked.alias("b")
    c = closes.alias("c")
    live = (c.join(b, F.col("c.book_id").eqNullSafe(F.col("b.book_id")), "left")
            .filter(F.col("b._t0").isNull() | (F.col("c.event_id") > F.col("b._t0")))
            .select("c.book_id", "c.event_id", "c._closes").checkpoint())

    # The checkout accepted after each one: the first checkout after its return.
    probes = live.select("book_id", F.col("_closes").alias("_at"), F.col("event_id").alias("_from"),
                         F.lit(False).alias("_is_checkout")).filter(F.col("_at").isNotNull())
    marks = live.select("book_id", F.col("event_id").alias("_at"), F.lit(None).cast("long").alias("_from"),
                        F.lit(True).alias("_is_checkout"))
    following = next_marked(probes.unionByName(marks), "book_id", "_at", F.col("_is_checkout"), "_next") \
        .filter(~F.col("_is_checkout") & F.col("_next").isNotNull())
    jump = following.select(F.col("_from").alias("_node"), F.col("_next").alias("_jump")).checkpoint()
    starts = live.groupBy("book_id").agg(F.min("event_id").alias("_node")).select("_node")
    accepted = _chain(starts.checkpoint(), jump)

    accepted_returns = live.join(accepted, live["event_id"] == accepted["_node"], "left_semi") \
        .select(F.col("_closes").alias("event_id")).filter(F.col("event_id").isNotNull()) \
        .unionByName(stored_returns).withColumn("_ok", F.lit(True))
    accepted_checkouts = accepted.select(F.col("_node").alias("event_id"), F.lit(True).alias("_ok"))
    ok = accepted_checkouts.unionByName(accepted_returns).dropDuplicates(["event_id"])
    d = ev.join(ok, "event_id", "left").withColumn("accepted", F.coalesce("_ok", F.lit(False)))
    return d.select(*EVENT_COLUMNS, "accepted",
                    F.when(F.col("_out") & ~F.col("accepted"), F.lit(ON_LOAN)).cast("string").alias("reject_reason"))


def _chain(starts: DataFrame, jump: DataFrame) -> DataFrame:
    """``_node`` of every node reachable from ``starts`` along ``jump``.

    Round k holds the nodes within 2**k steps of a start and the 2**k-step
    jumps; following the jumps from every reached node adds the next 2**k
    nodes, and squaring the jump table doubles the step.
    """
    path = starts
    while True:
        reached = path.join(jump, "_node").select(F.col("_jump").alias("_node")).checkpoint()
        if reached.isEmpty():
            return path
        path = path.unionByName(reached).checkpoint()
        a, b = jump.alias("a"), jump.alias("b")
        jump = a.join(b, F.col("a._jump") == F.col("b._node")).select("a._node", F.col("b._jump")).checkpoint()


def apply_desk_events(events: DataFrame, loans: DataFrame) -> dict[str, DataFrame]:
    """Accepted checkouts become loans; closing returns set ``returned_on``.

    Returns ``changed`` (inserted or returned loans with final values),
    ``loans`` (the new snapshot) and ``rejected`` (refused checkouts).
    """
    d = judge_events(events, loans).cache()
    event_day = utc_day("event_at")
    closed = (d.filter((F.col("kind") == "return") & F.col("accepted"))
              .select("loan_id", event_day.alias("_returned")))
    new = (d.filter((F.col("kind") == "checkout") & F.col("accepted"))
           .select("loan_id", "student_id", "book_id", F.col("librarian_id").alias("checked_out_by"),
                   event_day.alias("borrowed_on"), "due_on", F.lit(None).cast("date").alias("returned_on")))
    combined = loans.select(*SCHEMAS["loans"].names, F.lit(False).alias("_new")).unionByName(
        new.withColumn("_new", F.lit(True)))
    j = combined.join(closed, "loan_id", "left")
    final = j.withColumn("returned_on", F.coalesce(F.col("returned_on"), F.col("_returned")))
    changed = final.filter(F.col("_new") | (F.col("_returned").isNotNull())).select(*SCHEMAS["loans"].names)
    rejected = d.filter((F.col("kind") == "checkout") & ~F.col("accepted"))
    return {"changed": changed, "loans": final.select(*SCHEMAS["loans"].names), "rejected": rejected,
            "decisions": d}


def checkout_decisions(decisions: DataFrame) -> DataFrame:
    return (decisions.filter(F.col("kind") == "checkout")
            .select("event_id", "loan_id", "book_id", "accepted", "reject_reason"))

