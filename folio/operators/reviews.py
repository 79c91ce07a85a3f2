"""Review aggregates, listings, rankings and deletions.

Reviews are grouped on the free-text ``book_id`` string exactly ('7' and
'007' are separate books). Repeated copies of a review document count once:
the first aggregation is keyed by ``(book_id, review_id)``, which spreads a
hot book over many tasks, and the per-book aggregate after it is partially
combined before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.numeric import mean_rating, rating_average
from folio.functions.ranking import dense_number, positions_within
from folio.functions.text import is_hex24, strip
from folio.session import shared_dir
from folio.operators.resolve import attach_titles, resolve_book_ref

REVIEW_COLUMNS = ["review_id", "book_id", "reviewer", "text", "rating", "created_at"]
MAX_PAGE = 200
COUNT_BITS = 40     # reviews of one book stay below 2 to this power
MAX_TOP = 50


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.dropDuplicates(["review_id"])


def book_totals(reviews: DataFrame) -> DataFrame:
    """``book_id, total, review_count`` over distinct reviews."""
    per_review = reviews.groupBy("book_id", "review_id").agg(F.first("rating").alias("rating"))
    return per_review.groupBy("book_id").agg(
        F.sum(F.col("rating").cast("long")).alias("total"),
        F.count(F.lit(1)).alias("review_count"))


def book_rating_summary(reviews: DataFrame) -> DataFrame:
    """``book_id, avg_rating, review_count`` for every reviewed book id."""
    t = book_totals(reviews)
    return t.select("book_id", rating_average(F.col("total"), F.col("review_count")).alias("avg_rating"),
                    F.col("review_count").cast("long").alias("review_count"))


def review_activity_by_reviewer(reviews: DataFrame) -> DataFrame:
    """Number of reviews, average rating and first and latest review of every
    reviewer, with copies of a review counted once."""
    return (distinct_reviews(reviews).groupBy("reviewer")
            .agg(F.count(F.lit(1)).alias("review_count"), F.sum("rating").alias("_total"),
                 F.min("created_at").alias("first_review_at"), F.max("created_at").alias("latest_review_at"))
            .select("reviewer", "review_count", rating_average(F.col("_total"), F.col("review_count")).alias("avg_rating"),
                    "first_review_at", "latest_review_at"))


def rating_summary(requests: DataFrame, reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Average rating per average-rating request, which names a book by id or title."""
    refs = resolve_book_ref(requests, books)
    totals = book_totals(reviews).withColumnRenamed("book_id", "book_ref")
    j = refs.join(totals.hint("merge"), "book_ref", "left")
    missing = F.col("book_ref").isNull()
    count = F.coalesce(F.col("review_count"), F.lit(0)).cast("long")
    return j.select(
        "lookup_id",
        F.col("book_ref").alias("book_id"),
        F.when(~missing, rating_average(F.col("total"), count)).alias("avg_rating"),
        F.when(~missing, count).alias("review_count"),
        F.when(missing, F.lit("book_id or title required")).alias("reject_reason"))


def parse_limit(arg, default: int):
    """The integer a request argument spells (NULL argument gives the
    default); NULL when it does not spell an integer. Numbers of more than 18
    digits count as 10^18 with their sign."""
    s = strip(arg)
    digits = F.length(F.regexp_replace(s, "^[+-]?0*", ""))
    huge = F.when(s.startswith("-"), -10 ** 18).otherwise(10 ** 18)
    return F.when(F.col(arg).isNull() if isinstance(arg, str) else arg.isNull(), F.lit(default).cast("long")) \
        .when(s.rlike(r"\A[+-]?[0-9]+\z"), F.when(digits > 18, huge).otherwise(s.try_cast("long")))


# Positions per chunk when an unlimited listing is joined to its reviews.
LISTING_CHUNK = 10_000


def _chunks(n: Column) -> Column:
    """The chunk numbers covering positions 1..n (none when n is 0)."""
    last = F.floor((n - 1) / LISTING_CHUNK).cast("long")
    return F.explode(F.when(n > 0, F.sequence(F.lit(0).cast("long"), last))
                     .otherwise(F.array().cast("array<long>"))).alias("_chunk")


def _chunk_of(position: str) -> Column:
    return F.floor((F.col(position) - 1) / LISTING_CHUNK).cast("long")


def latest_reviews(requests: DataFrame, reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Newest reviews first for each review-listing request.

    The page size L is ``min(limit, 200)``; 0 means no limit and a negative
    size counts as its magnitude. A request naming a book lists that book's
    reviews; one naming nothing, or a title that does not resolve, lists all.

    A request for up to 200 reviews needs at most the newest 200 reviews of its book
    or overall: the per-book ones are a ``row_number() <= 200`` filter, which
    Spark pre-limits in every partition before the shuffle, so a hot book
    never reaches one task whole; the overall ones are a top-k. Requests are
    expanded into their wanted positions and equi-joined to those. Spark
    doesn't foresee how many positions that makes, so it must not broadcast them.

    An unlimited request returns its whole candidate list, and a negative size
    can ask for more than 200, so only then are
    reviews numbered in full (dense numbering without a single-task window),
    and per book only for the books such requests name. The request is
    expanded into the position chunks of its list and equi-joined on the
    chunk, so each join task holds one chunk of reviews.
    """
    refs = resolve_book_ref(requests, books)
    limits = requests.select("lookup_id", parse_limit("limit_arg", 50).alias("_raw"))
    shared_dir(requests.sparkSession)
    reqs = (refs.join(limits.hint("merge"), "lookup_id")
            .filter(F.col("_raw").isNotNull())
            .withColumn("_l", F.least(F.col("_raw"), F.lit(MAX_PAGE)))
            .withColumn("_l", F.when(F.col("_l") == 0, F.lit(None)).otherwise(F.abs("_l")))
            .checkpoint())
    docs = distinct_reviews(reviews).select(*REVIEW_COLUMNS)
    order = [F.col("created_at").desc_nulls_last(), F.col("review_id").desc_nulls_last()]
    cols = ["lookup_id", F.col("position").cast("int").alias("position"), *REVIEW_COLUMNS]
    one = reqs.filter(F.col("book_ref").isNotNull())
    every = reqs.filter(F.col("book_ref").isNull())
    paged = F.coalesce(F.col("_l") <= MAX_PAGE, F.lit(False))

    newest_by_book = (docs.withColumn("position", F.row_number().over(Window.partitionBy("book_id").orderBy(*order)))
                      .filter(F.col("position") <= MAX_PAGE))
    newest = docs.orderBy(*order).limit(MAX_PAGE) \
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    pages = F.explode(F.sequence(F.lit(1), F.col("_l").cast("int"))).alias("position")
    parts = [
        one.filter(paged).select("lookup_id", F.col("book_ref").alias("book_id"), pages)
        .join(newest_by_book.hint("merge"), ["book_id", "position"]),
        every.filter(paged).select("lookup_id", pages).join(F.broadcast(newest), "position"),
    ]

    wanted = F.coalesce(F.col("_l"), F.lit((1 << 63) - 1)).alias("_wanted")
    whole_books = one.filter(~paged).select("lookup_id", F.col("book_ref").alias("book_id"), wanted)
    if not whole_books.isEmpty():
        subset = docs.join(whole_books.select("book_id").distinct(), "book_id", "left_semi")
        by_book = positions_within(subset, ["book_id"], order, "position")
        counts = subset.groupBy("book_id").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(whole_books.join(counts.hint("merge"), "book_id")
                     .select("lookup_id", "book_id", "_wanted", _chunks(F.least("_n", "_wanted")))
                     .join(by_book.withColumn("_chunk", _chunk_of("position")).hint("merge"), ["book_id", "_chunk"])
                     .filter(F.col("position") <= F.col("_wanted")))
    whole = every.filter(~paged).select("lookup_id", wanted)
    if not whole.isEmpty():
        overall = dense_number(docs, order, "position")
        total = docs.count()
        parts.append(whole.select("lookup_id", "_wanted", _chunks(F.least(F.lit(total).cast("long"), F.col("_wanted"))))
                     .join(overall.withColumn("_chunk", _chunk_of("position")).hint("merge"), "_chunk")
                     .filter(F.col("position") <= F.col("_wanted")))
    out = parts[0].select(*cols)
    for part in parts[1:]:
        out = out.unionByName(part.select(*cols))
    return out


def _ranked_books(reviews: DataFrame) -> DataFrame:
    t = book_totals(reviews)
    return t.withColumn("_mean", mean_rating(F.col("total"), F.col("review_count")))


def _rank_order():
    return [F.col("_mean").desc(), F.col("review_count").desc(), F.col("book_id").asc()]


def top_rated_books(reviews: DataFrame, books: DataFrame, limit: int = 3, min_reviews: int = 1) -> DataFrame:
    """Best-rated books: unrounded mean first, then review count, then id.

    The limit is clamped to 1-50 and the minimum count to at least 1. Titles
    are looked up only for the ranked rows.
    """
    L = max(1, min(int(limit), MAX_TOP))
    M = max(1, int(min_reviews))
    ranked = _ranked_books(reviews).filter(F.col("review_count") >= M).orderBy(*_rank_order()).limit(L)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.orderBy(*_rank_order())).cast("int"))
    titled = ranked.join(attach_titles(ranked.select("book_id"), books), "book_id")
    return titled.select("rank", "book_id", "title",
                         rating_average(F.col("total"), F.col("review_count")).alias("avg_rating"),
                         F.col("review_count").cast("long").alias("review_count")).orderBy("rank")


def top_rated_requests(requests: DataFrame, reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Answer every top-rated request with its own page size and minimum count.

    For each review count c, only the 50 best books with exactly c reviews
    can appear in any answer, so the books are first cut to that shortlist
    (at most 50 x the number of distinct counts, a bound that grows with the
    square root of the review count). The best 50 are kept for every range of
    counts whose width is a power of two; "M or more" is at most one such range
    of each width, so each distinct minimum meets only a few short lists.
    """
    reqs = (requests.select("lookup_id", parse_limit("limit_arg", 3).alias("_l"),
                            parse_limit("min_reviews_arg", 1).alias("_m"))
            .filter(F.col("_l").isNotNull() & F.col("_m").isNotNull())
            .select("lookup_id",
                    F.greatest(F.lit(1), F.least(F.col("_l"), F.lit(MAX_TOP))).cast("int").alias("L"),
                    F.greatest(F.lit(1), F.col("_m")).alias("M")))
    ranked = _ranked_books(reviews)
    shortlist = (ranked.withColumn("_r", F.row_number().over(
        Window.partitionBy("review_count").orderBy(F.col("_mean").desc(), F.col("book_id").asc())))
        .filter(F.col("_r") <= MAX_TOP).drop("_r"))
    minimums = reqs.select("M").distinct()
    widths = F.explode(F.sequence(F.lit(0), F.lit(COUNT_BITS - 1))).alias("_width")
    best = Window.partitionBy("_width", "_range").orderBy(*_rank_order())
    lists = (shortlist.select("*", widths).withColumn("_range", F.expr("shiftright(review_count, _width)"))
             .filter("_range % 2 = 1").withColumn("_r", F.row_number().over(best)).filter(F.col("_r") <= MAX_TOP).drop("_r"))
    ranges = (minimums.filter(F.col("M") < 1 << COUNT_BITS).select("M", widths)
              .withColumn("_below", F.expr("shiftright(M - 1, _width)")).filter("_below % 2 = 0")
              .select("M", "_width", (F.col("_below") + 1).alias("_range")))
    per_min = (ranges.join(lists, ["_width", "_range"])
               .withColumn("rank", F.row_number().over(Window.partitionBy("M").orderBy(*_rank_order())))
               .filter(F.col("rank") <= MAX_TOP))
    wanted = reqs.select("lookup_id", "M", F.explode(F.sequence(F.lit(1), F.col("L"))).alias("rank"))
    hits = wanted.join(per_min.hint("merge"), ["M", "rank"])
    titles = attach_titles(hits.select("book_id"), books)
    return hits.join(titles.hint("merge"), "book_id").select(
        "lookup_id", F.col("rank").cast("int").alias("rank"), "book_id", "title",
        rating_average(F.col("total"), F.col("review_count")).alias("avg_rating"),
        F.col("review_count").cast("long").alias("review_count"))


def delete_reviews(deletions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Outcome per deletion request: 'invalid', 'deleted' or 'absent'.

    Only 24 hex digits are valid; ids compare in lower case. The first valid
    request (by time, then id) naming a stored review deletes it; later ones
    find it absent.
    """
    reqs = deletions.dropDuplicates(["deletion_id"]).select(
        "deletion_id", "requested_at",
        F.when(is_hex24("review_id"), F.lower("review_id")).alias("review_id"))
    valid = reqs.filter(F.col("review_id").isNotNull())
    # the request that deletes each stored review; invalid requests never meet a join or a group
    first = (valid.groupBy("review_id").agg(F.min(F.struct("requested_at", "deletion_id")).alias("_first"))
             .join(reviews.select("review_id").distinct(), "review_id", "left_semi")
             .select(F.col("_first.deletion_id").alias("deletion_id"), F.lit(True).alias("_deletes")))
    judged = valid.join(first, "deletion_id", "left").select(
        "deletion_id", "review_id",
        F.when(F.col("_deletes"), F.lit("deleted")).otherwise(F.lit("absent")).alias("outcome"))
    return judged.unionByName(reqs.filter(F.col("review_id").isNull())
                              .select("deletion_id", "review_id", F.lit("invalid").alias("outcome")))


def apply_review_deletions(deletions: DataFrame, reviews: DataFrame) -> DataFrame:
    """The review collection after all deletions, one row per remaining review."""
    deleted = delete_reviews(deletions, reviews).filter(F.col("outcome") == "deleted").select("review_id")
    return distinct_reviews(reviews).join(deleted, "review_id", "left_anti").select(*REVIEW_COLUMNS)


# Reference SQL (DuckDB) for the deletion jobs.
DELETE_REVIEWS_SQL = """
WITH r AS (
  SELECT DISTINCT deletion_id, requested_at,
         CASE WHEN regexp_full_match(review_id, '[0-9a-fA-F]{24}') THEN lower(review_id) END AS review_id
  FROM review_deletions
),
s AS (SELECT DISTINCT review_id FROM reviews)
SELECT r.deletion_id, r.review_id,
  CASE WHEN r.review_id IS NULL THEN 'invalid'
       WHEN s.review_id IS NOT NULL
            AND row_number() OVER (PARTITION BY r.review_id ORDER BY r.requested_at, r.deletion_id) = 1 THEN 'deleted'
       ELSE 'absent' END AS outcome
FROM r LEFT JOIN s ON s.review_id = r.review_id
"""

APPLY_REVIEW_DELETIONS_SQL = f"""
SELECT DISTINCT review_id, book_id, reviewer, text, rating, created_at FROM reviews
WHERE review_id NOT IN (SELECT review_id FROM ({DELETE_REVIEWS_SQL}) WHERE outcome = 'deleted')
"""
