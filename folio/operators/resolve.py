"""Title resolution: which book does a typed title mean?

Three tiers, cheapest first; a probe resolved by one tier never reaches the
next:

1. exact: ``fold(title) == fold(probe)``, lowest id;
2. substring: ``fold(title) LIKE '%fold(probe)%'`` with '%' and '_' live,
   the first by ``(fold(title), book_id)``;
3. normalised: after lower-casing and dropping all but a-z and 0-9, the
   title contains the probe, lowest id.

Tiers 2 and 3 read every title once and join its pieces to the probes, so their
cost doesn't follow probes x books. Probes are de-duplicated first.

Answers and titles are joined by merging: Spark takes them for much smaller than
they are, and a broadcast would send all of them through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.session import shared_dir
from folio.functions.text import fold, normalize_alnum, sql_fold, sql_strip, strip
from folio.operators.textjoin import best_matches


def title_probes(lookups: DataFrame) -> DataFrame:
    """Distinct non-blank stripped titles typed into any request."""
    return (lookups.select(strip("title").alias("probe"))
            .filter(F.col("probe").isNotNull() & (F.col("probe") != ""))
            .distinct())


def _with_pid(probes: DataFrame) -> DataFrame:
    # The probe text itself is the key: a hash of it could collide.
    return probes.select("probe", F.col("probe").alias("pid"))


def resolve_title_exact(probes: DataFrame, books: DataFrame) -> DataFrame:
    """``probe, book_id``: lowest id whose folded title equals the folded probe."""
    by_title = books.groupBy(fold("title").alias("key")).agg(F.min("book_id").alias("book_id"))
    return (probes.withColumn("key", fold("probe"))
            .join(by_title.hint("merge"), "key", "left")
            .select("probe", "book_id"))


def resolve_title_substring(probes: DataFrame, books: DataFrame) -> DataFrame:
    """``probe, book_id``: first book by (fold(title), id) matching '%probe%'.
    A '%' at either end of the probe changes nothing, so it is left out."""
    p = _with_pid(probes).withColumn("term", F.btrim(fold("probe"), F.lit("%")))
    texts = books.select("book_id", fold(F.coalesce("title", F.lit(""))).alias("ftitle"))
    found = best_matches(p.select("pid", "term"), "pid", "term", texts, "book_id", "ftitle", F.col("ftitle"))
    return p.join(found.hint("merge"), "pid", "left").select("probe", "book_id")


def resolve_title_normalized(probes: DataFrame, books: DataFrame) -> DataFrame:
    """``probe, book_id``: lowest id whose normalised title contains the
    normalised probe; NULL when the normalised probe is empty."""
    p = _with_pid(probes).withColumn("term", normalize_alnum("probe"))
    texts = books.select("book_id", normalize_alnum("title").alias("ntitle"))
    found = best_matches(p.filter(F.col("term") != "").select("pid", "term"), "pid", "term", texts, "book_id", "ntitle",
                         F.lit(0), wildcards=False)
    return p.join(found.hint("merge"), "pid", "left").select("probe", "book_id")


def resolve_titles(probes: DataFrame, books: DataFrame) -> DataFrame:
    """``probe, book_id`` (decimal text), ``match_tier`` (1, 2, 3 or NULL).

    The probe set and each tier's answers (one row per probe) are
    checkpointed, so a later tier never recomputes an earlier one.
    """
    shared_dir(probes.sparkSession)
    probes = probes.select("probe").distinct().checkpoint()
    t1 = resolve_title_exact(probes, books).filter(F.col("book_id").isNotNull()) \
        .withColumn("match_tier", F.lit(1)).checkpoint()
    rest1 = probes.join(t1.hint("merge"), "probe", "left_anti").checkpoint()
    t2 = resolve_title_substring(rest1, books).filter(F.col("book_id").isNotNull()) \
        .withColumn("match_tier", F.lit(2)).checkpoint()
    rest2 = rest1.join(t2.hint("merge"), "probe", "left_anti").checkpoint()
    t3 = resolve_title_normalized(rest2, books).filter(F.col("book_id").isNotNull()) \
        .withColumn("match_tier", F.lit(3))
    found = t1.unionByName(t2).unionByName(t3)
    return (probes.join(found.hint("merge"), "probe", "left")
            .select("probe", F.col("book_id").cast("string").alias("book_id"),
                    F.col("match_tier").cast("int").alias("match_tier")))


def resolve_book_ref(requests: DataFrame, books: DataFrame, key: str = "lookup_id",
                     id_col: str = "book_id", title_col: str = "title") -> DataFrame:
    """``key, book_ref, source`` for each request.

    A non-blank stripped id wins untouched (source 'id'); otherwise a
    non-blank stripped title goes through the resolver (source 'title',
    NULL when unresolved); otherwise NULL with source 'none'.
    """
    r = requests.select(key, F.coalesce(strip(id_col), F.lit("")).alias("_id"),
                        F.coalesce(strip(title_col), F.lit("")).alias("_title"))
    # Only requests that need their title looked up are joined, so those
    # without one never share a key.
    needs_title = (F.col("_id") == "") & (F.col("_title") != "")
    by_title = r.filter(needs_title)
    resolved = resolve_titles(by_title.select(F.col("_title").alias("probe")), books)
    titled = (by_title.join(resolved.select(F.col("probe").alias("_title"), "book_id").hint("merge"), "_title", "left")
              .select(key, F.col("book_id").alias("book_ref"), F.lit("title").alias("source")))
    return titled.unionByName(r.filter(~needs_title).select(
        key, F.nullif(F.col("_id"), F.lit("")).alias("book_ref"),
        F.when(F.col("_id") != "", F.lit("id")).otherwise(F.lit("none")).alias("source")))


def catalogue_number(col: str) -> Column:
    """The number that a free-text book id spells: a decimal integer, with
    optional surrounding white space, sign, leading zeros and an all-zero
    fraction; NULL for other texts."""
    digits = F.regexp_extract(F.col(col), r"^\s*([+-]?[0-9]+)(\.0*)?\s*$", 1)
    return F.when(F.col(col).rlike(r"^\s*[+-]?[0-9]+(\.0*)?\s*$"), digits.try_cast("decimal(38,0)").try_cast("long"))


def attach_titles(book_ids: DataFrame, books: DataFrame, col: str = "book_id") -> DataFrame:
    """``book_id, title`` for free-text book ids; ids that name no book get
    'Book <id>'."""
    keyed = book_ids.select(col).distinct().withColumn("_num", catalogue_number(col))
    catalogue = books.select(F.col("book_id").alias("_num"), F.col("title").alias("_title"), F.lit(True).alias("_hit"))
    titled = keyed.join(catalogue.hint("merge"), "_num", "left")
    return titled.select(
        F.col(col).alias("book_id"),
        F.when(F.col("_hit"), F.col("_title"))
        .otherwise(F.concat(F.lit("Book "), F.col(col))).alias("title"))


# Reference SQL (DuckDB) for the exact tier and the title lookup.

RESOLVE_TITLE_EXACT_SQL = f"""
WITH p AS (SELECT DISTINCT {sql_strip('title')} AS probe FROM lookups WHERE coalesce({sql_strip('title')}, '') <> '')
SELECT p.probe, min(b.book_id) AS book_id FROM p LEFT JOIN books b ON {sql_fold('b.title')} = {sql_fold('p.probe')}
GROUP BY p.probe
"""

ATTACH_TITLES_SQL = """
WITH ids AS (SELECT DISTINCT book_id FROM reviews),
n AS (SELECT book_id,
        CASE WHEN regexp_full_match(book_id, '\\s*[+-]?[0-9]+(\\.0*)?\\s*')
             THEN try_cast(regexp_extract(book_id, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS num
      FROM ids)
SELECT n.book_id, CASE WHEN b.book_id IS NOT NULL THEN b.title ELSE 'Book ' || n.book_id END AS title
FROM n LEFT JOIN books b ON b.book_id = n.num
"""
