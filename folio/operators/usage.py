"""How books are used: which are borrowed by the same students, and how long
each is out on loan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _top(rows: DataFrame, by: str, order: list, size: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("rank", place).filter(F.col("rank") <= size)


def _pairs(rows: DataFrame, key: str, member: str, name: str) -> DataFrame:
    """``one, other`` and, as ``name``, how many keys both have. Each unordered
    pair is counted once and then given in both directions."""
    a, b = rows.alias("a"), rows.alias("b")
    once = (a.join(b, (F.col(f"a.{key}") == F.col(f"b.{key}")) & (F.col(f"a.{member}") < F.col(f"b.{member}")))
            .groupBy(F.col(f"a.{member}").alias("one"), F.col(f"b.{member}").alias("other"))
            .agg(F.count(F.lit(1)).alias(name)))
    return once.unionByName(once.select(F.col("other").alias("one"), F.col("one").alias("other"), name))


def also_borrowed(loans: DataFrame, books: DataFrame, students: DataFrame, size: int = 10,
                  many: int = 300) -> DataFrame:
    """For every book, the ``size`` other books that share most borrowers with it:
    ``book_id, rank, other_book_id, other_title, shared_students``.

    The pairs of books of one student grow with the square of their number. So
    only students with up to ``many`` books are paired. Of the others, each book
    has the list of those who borrowed it, and books with equal lists are alike:
    ``size + 1`` of them, the smallest ids, can stand for all. A book beyond them
    shares no more with any given book than they do, and loses every tie.
    """
    borrowed = (loans.select("student_id", "book_id").distinct()
                .join(students.select("student_id").distinct(), "student_id", "left_semi")
                .join(books.select("book_id").distinct(), "book_id", "left_semi"))
    keen = borrowed.groupBy("student_id").count().filter(F.col("count") > many).select("student_id")
    paired = _pairs(borrowed.join(keen, "student_id", "left_anti"), "student_id", "book_id", "_paired")

    readers = (borrowed.join(keen, "student_id", "left_semi").groupBy("book_id")
               .agg(F.sort_array(F.collect_list("student_id")).alias("_readers")))
    listed = lambda book: readers.select(F.col("book_id").alias(book), F.col("_readers").alias(f"_{book}"))
    nobody = F.array().cast("array<bigint>")
    shared = F.size(F.array_intersect(F.coalesce("_one", nobody), F.coalesce("_other", nobody)))
    met = (paired.join(listed("one"), "one", "left").join(listed("other"), "other", "left")
           .select("one", "other", (F.col("_paired") + shared).alias("shared_students")))

    # Candidates of a list of readers: the best books of all lists that share a reader with it.
    alike = _top(readers, "_readers", [F.col("book_id")], size + 1).select("_readers", "book_id")
    lists = readers.select("_readers").distinct().select("_readers", F.explode("_readers").alias("_reader"))
    near = (lists.alias("a").join(lists.alias("b"), "_reader")
            .groupBy(F.col("a._readers").alias("_readers"), F.col("b._readers").alias("_near"))
            .agg(F.count(F.lit(1)).alias("shared_students")))
    best = _top(near.join(alike.select(F.col("_readers").alias("_near"), F.col("book_id").alias("other")), "_near"),
                "_readers", [F.col("shared_students").desc(), F.col("other")], size + 1)
    unmet = (readers.select("_readers", F.col("book_id").alias("one"))
             .join(best.select("_readers", "other", "shared_students"), "_readers")
             .filter(F.col("one") != F.col("other")).select("one", "other", "shared_students"))

    found = met.unionByName(unmet).groupBy("one", "other").agg(F.max("shared_students").alias("shared_students"))
    ranked = _top(found, "one", [F.col("shared_students").desc(), F.col("other")], size)
    titles = books.groupBy(F.col("book_id").alias("other")).agg(F.min("title").alias("other_title"))
    return ranked.join(titles, "other").select(
        F.col("one").alias("book_id"), "rank", F.col("other").alias("other_book_id"), "other_title",
        F.col("shared_students").cast("long").alias("shared_students"))


def book_utilisation(books: DataFrame, loans: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Share of the days from ``start`` up to, not including, ``end`` on which
    each book was out: ``book_id, days_out, share, loans_started``.

    A book is out from the day it is borrowed until the day before it comes back,
    and days on which several of its loans overlap count once. Of all loans that
    begin on one day only the longest matters, so before any shuffle a book comes
    down to one row for each day of the period at most.
    """
    first, last = F.lit(start), F.lit(end)
    begun = F.greatest("borrowed_on", first)
    until = F.least(F.coalesce("returned_on", last), last)
    spans = (loans.filter((F.col("borrowed_on") < last) & (F.col("returned_on").isNull() | (F.col("returned_on") > first)
                                                           | (F.col("borrowed_on") >= first)))
             .groupBy("book_id", begun.alias("_from"))
             .agg(F.max(until).alias("_until"), F.count_if(F.col("borrowed_on") >= first).alias("_started")))
    earlier = Window.partitionBy("book_id").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("_until").over(earlier), first)
    out = (spans.withColumn("_days", F.greatest(F.lit(0), F.datediff("_until", F.greatest("_from", reached))))
           .groupBy("book_id").agg(F.sum("_days").alias("_days"), F.sum("_started").alias("_started")))
    days = F.coalesce("_days", F.lit(0)).cast("int")
    return books.select("book_id").join(out, "book_id", "left").select(
        "book_id", days.alias("days_out"), (days / F.lit((end - start).days)).cast("double").alias("share"),
        F.coalesce("_started", F.lit(0)).alias("loans_started"))
