"""How likely a loan is to come back late.

The estimate starts from the share of late loans in the past and adds what each
trait of the loan tells: its length, the reader and their major, the book and
its category, the librarian and their shift. What a value tells is the log-odds
of its past share of late loans. A value seen a few times may be late by chance,
so every share is drawn towards the overall one, and more so the less the values
of a trait differ beyond chance. A trait whose values don't differ adds nothing.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.session import shared_dir

LONGEST = 120   # days; longer loans count as this long, and those due before they began as -1


def _period() -> Column:
    return F.least(F.greatest(F.datediff("due_on", "borrowed_on"), F.lit(-1)), F.lit(LONGEST))


def _counts(rows: DataFrame, key: str, late: Column, n: Column) -> DataFrame:
    return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum(n).alias("n"), F.sum(late).alias("late"))


def _pull(sums: dict, share: float) -> float:
    """How many loans at the overall share each value's own loans are mixed with.

    The variance of the values' true shares is what the spread of their late loans
    has beyond that of coin tosses. All sums are exact, so the result doesn't depend
    on the order in which rows are read. Infinite if values differ by chance alone.
    """
    n, n2, late2, both = (int(sums[name] or 0) for name in ("n", "n2", "late2", "both"))
    chance = share * (1 - share)
    beyond = late2 - 2 * share * both + share * share * n2 - n * chance
    if beyond <= 0 or n2 <= n:
        return math.inf
    return max(1.0, chance * (n2 - n) / beyond - 1)


def late_return_risk(loans: DataFrame, students: DataFrame, books: DataFrame, librarians: DataFrame,
                     cut: dt.date) -> DataFrame:
    """``loan_id, late_probability`` for every loan borrowed from ``cut`` on.

    Learns from the loans that were both borrowed and due before ``cut``. Those not
    returned count as late. When the loans to judge came back plays no part. Unknown
    students, books and librarians, or NULL for them, leave the estimate as the other
    traits have it; with nothing to learn from, it is one half.
    """
    shared_dir(loans.sparkSession)
    day = F.lit(cut)
    late = (F.col("returned_on").isNull() | (F.col("returned_on") > F.col("due_on"))).cast("long")
    past = loans.filter((F.col("borrowed_on") < day) & (F.col("due_on") < day)).select(
        "student_id", "book_id", "checked_out_by", _period().alias("period"), late.alias("late"))
    owners = [("student_id", students.select("student_id", "major"), "major"),
              ("book_id", books.select("book_id", "category"), "category"),
              ("checked_out_by", librarians.select(F.col("librarian_id").alias("checked_out_by"), "shift"), "shift")]

    # One row for each value of a trait. Groups are counted from the values of their members.
    counts = {"period": _counts(past, "period", F.col("late"), F.lit(1)).checkpoint()}
    for key, owner, group in owners:
        counts[key] = _counts(past, key, F.col("late"), F.lit(1)).checkpoint()
        counts[group] = _counts(counts[key].join(owner.dropDuplicates([key]), key), group, F.col("late"), F.col("n"))

    total = counts["period"].agg(F.sum("n").alias("n"), F.sum("late").alias("late")).first()
    share = ((total["late"] or 0) + 1) / ((total["n"] or 0) + 2)
    exact = lambda a, b: F.sum(F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)"))
    sums = reduce(DataFrame.unionByName, [
        each.agg(F.sum("n").alias("n"), exact("n", "n").alias("n2"), exact("late", "late").alias("late2"),
                 exact("n", "late").alias("both")).withColumn("trait", F.lit(trait)) for trait, each in counts.items()])
    pull = {row["trait"]: _pull(row.asDict(), share) for row in sums.collect()}   # one row a trait

    def told(trait: str) -> DataFrame:
        """``trait`` value and what it adds to the log-odds, as ``_<trait>``."""
        weight = pull[trait]
        mixed = (F.col("late") + F.lit(share * weight)) / (F.col("n") + F.lit(weight))
        adds = F.log(mixed / (1 - mixed)) - math.log(share / (1 - share)) if math.isfinite(weight) else F.lit(0.0)
        return counts[trait].select(trait, adds.alias(f"_{trait}"))

    judged = (loans.filter(F.col("borrowed_on") >= day).withColumn("period", _period())
              .join(F.broadcast(told("period")), "period", "left"))   # at most LONGEST + 2 rows
    odds = F.lit(math.log(share / (1 - share))) + F.coalesce("_period", F.lit(0.0))
    for key, owner, group in owners:
        if math.isfinite(pull[group]):
            judged = judged.join(owner.dropDuplicates([key]).join(told(group), group).select(key, f"_{group}"), key, "left")
            odds = odds + F.coalesce(f"_{group}", F.lit(0.0))
        if math.isfinite(pull[key]):
            judged = judged.join(told(key), key, "left")
            odds = odds + F.coalesce(f"_{key}", F.lit(0.0))
    return judged.select("loan_id", (1 / (1 + F.exp(-odds))).alias("late_probability"))
