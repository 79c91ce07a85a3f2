"""Yearly figures of the library, and how well books were rated when they were
borrowed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.dates import utc_day
from folio.functions.numeric import rating_average
from folio.operators.reviews import distinct_reviews

GROUPS = ["year", "category", "major"]

#: What the statistics are grouped by, from the whole library to the finest groups.
LEVELS = [[], ["year"], ["year", "category"], ["year", "major"], GROUPS]


def _by_level(loans: DataFrame, member: str, name: str) -> DataFrame:
    """``level``, its groups, ``loans`` and as ``name`` the number of distinct
    ``member`` values. Loans come down to one row for each member and finest group
    before they are repeated for every level."""
    finest = loans.groupBy(*GROUPS, member).agg(F.count(F.lit(1)).alias("loans"))
    level = F.explode(F.array(*[
        F.struct(F.lit(", ".join(level) or "all").alias("level"),
                 *[(F.col(group) if group in level else F.lit(None).cast(finest.schema[group].dataType)).alias(group)
                   for group in GROUPS])
        for level in LEVELS]))
    members = (finest.select(level.alias("_level"), member, "loans").select("_level.*", member, "loans")
               .groupBy("level", *GROUPS, member).agg(F.sum("loans").alias("loans")))
    return members.groupBy("level", *GROUPS).agg(F.sum("loans").alias("loans"), F.count(member).alias(name))


def yearly_circulation(loans: DataFrame, books: DataFrame, students: DataFrame) -> DataFrame:
    """``level, year, category, major, loans, borrowers, titles_used``: loans and
    distinct students and books for each of ``LEVELS``.

    ``level`` names the columns that a row is grouped by and thus tells a subtotal
    from the group of books without a category. Unknown students and books count,
    in the groups without a major or category.
    """
    categories = books.groupBy("book_id").agg(F.min("category").alias("category"))
    majors = students.groupBy("student_id").agg(F.min("major").alias("major"))
    known = (loans.select("student_id", "book_id", F.year("borrowed_on").alias("year"))
             .join(categories, "book_id", "left").join(majors, "student_id", "left"))
    borrowers = _by_level(known, "student_id", "borrowers").withColumn("titles_used", F.lit(0).cast("long"))
    titles = _by_level(known, "book_id", "titles_used").withColumn("borrowers", F.lit(0).cast("long"))
    # Both sides have the same groups; adding them up needs no join on columns with NULLs.
    return (borrowers.unionByName(titles).groupBy("level", *GROUPS)
            .agg(F.max("loans").alias("loans"), F.sum("borrowers").alias("borrowers"), F.sum("titles_used").alias("titles_used")))


def rating_at_checkout(loans: DataFrame, reviews: DataFrame) -> DataFrame:
    """``loan_id, book_id, borrowed_on, reviews_before, avg_rating``: the reviews
    that a loan's book had when the day of the loan began, in UTC.

    Reviews and loans come down to one row for each book and day before anything is
    put in order, so even the most reviewed book is a list of days, not of reviews.
    A review counts for a loan if its book id is written in plain digits.
    """
    asked = loans.select(F.col("book_id").cast("string").alias("_book"), F.col("borrowed_on").alias("_day")).distinct()
    # Only reviews of borrowed books are worth de-duplicating.
    rated = distinct_reviews(reviews.join(asked.select(F.col("_book").alias("book_id")), "book_id", "left_semi"))
    days = (rated.groupBy(F.col("book_id").alias("_book"), utc_day("created_at").alias("_day"))
            .agg(F.count("created_at").alias("_n"), F.sum("rating").alias("_total"), F.count("rating").alias("_rated")))
    nothing = [F.lit(0).cast("long").alias(name) for name in ("_n", "_total", "_rated")]
    earlier = Window.partitionBy("_book").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    so_far = (reduce(DataFrame.unionByName, [days.filter(F.col("_day").isNotNull()), asked.select("_book", "_day", *nothing)])
              .groupBy("_book", "_day").agg(*[F.sum(name).alias(name) for name in ("_n", "_total", "_rated")])
              .select("_book", "_day", *[F.sum(name).over(earlier).alias(name) for name in ("_n", "_total", "_rated")]))
    return (loans.withColumn("_book", F.col("book_id").cast("string")).withColumn("_day", F.col("borrowed_on"))
            .join(so_far, ["_book", "_day"], "left")
            .select("loan_id", "book_id", "borrowed_on", F.coalesce("_n", F.lit(0)).alias("reviews_before"),
                    F.when(F.col("_rated") > 0, rating_average(F.col("_total"), F.col("_rated"))).alias("avg_rating")))


# Reference SQL (DuckDB) for the yearly figures.
YEARLY_CIRCULATION_SQL = """
WITH l AS (
    SELECT year(borrowed_on)::INT AS year, b.category, s.major, l.student_id, l.book_id FROM loans l
    LEFT JOIN (SELECT book_id, min(category) AS category FROM books GROUP BY book_id) b ON b.book_id = l.book_id
    LEFT JOIN (SELECT student_id, min(major) AS major FROM students GROUP BY student_id) s ON s.student_id = l.student_id)
SELECT CASE grouping(year, category, major) WHEN 7 THEN 'all' WHEN 3 THEN 'year' WHEN 1 THEN 'year, category'
            WHEN 2 THEN 'year, major' ELSE 'year, category, major' END AS level,
       year, category, major, count(*) AS loans, count(DISTINCT student_id) AS borrowers, count(DISTINCT book_id) AS titles_used
FROM l GROUP BY GROUPING SETS ((), (year), (year, category), (year, major), (year, category, major))
"""
