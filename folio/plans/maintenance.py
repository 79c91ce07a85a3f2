"""Jobs that bring a whole library up to date, and the repairs of its tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.text import integer_text
from folio.operators import integrity, resolve
from folio.operators.reviews import distinct_reviews
from folio.plans import catalogue, circulation, ingest
from folio.plans.common import opened, output_store
from folio.sources import tables as io
from folio.sources.schemas import KEYS
from folio.sources.store import Store


def nightly_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Take in new books, new reviews, review deletions and desk events, in this
    order, each on what the step before it left in the store.

    Returns ``table_name, rows_before, inserted, updated, deleted, rows_after``
    for books, reviews and loans. Rows count by distinct id. What a step refused
    lies in the store with its reason.
    """
    path = output_store(spark, "nightly_refresh", store)
    before = Store(spark, root, path)
    books = ingest.ingest_book_submissions(spark, root, path).filter(F.col("outcome") == "inserted")
    reviews = (ingest.ingest_review_submissions(spark, root, path).filter(F.col("reject_reason").isNull())
               .join(before.read("reviews").select("review_id").hint("merge"), "review_id", "left_anti"))
    deleted = catalogue.review_deletion_outcomes(spark, root, path).filter(F.col("outcome") == "deleted")
    loans = circulation.apply_desk_events(spark, root, path).join(
        before.read("loans").select("loan_id", F.lit(True).alias("_known")).distinct().hint("merge"), "loan_id", "left")
    changes = [books.select(F.lit("books").alias("table_name"), F.lit("inserted").alias("change")),
               reviews.select(F.lit("reviews"), F.lit("inserted")), deleted.select(F.lit("reviews"), F.lit("deleted")),
               loans.select(F.lit("loans"), F.when(F.col("_known"), "updated").otherwise("inserted"))]
    counted = reduce(DataFrame.union, changes).groupBy("table_name").agg(
        *[F.count_if(F.col("change") == change).alias(change) for change in ("inserted", "updated", "deleted")])
    return (_ids(before, "rows_before").join(_ids(Store(spark, root, path), "rows_after"), "table_name")
            .join(counted, "table_name", "left")
            .select("table_name", "rows_before", *[F.coalesce(change, F.lit(0)).alias(change)
                                                   for change in ("inserted", "updated", "deleted")], "rows_after"))


def _ids(tables: Store, name: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        tables.read(table).select(F.count_distinct(KEYS[table]).alias(name)).withColumn("table_name", F.lit(table))
        for table in ("books", "reviews", "loans")])


def changed_values(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """``table_name, row_id, change, column_name, old_value, new_value``: one row
    for each row that only one side has, and one for each value that differs."""
    key = KEYS[name]
    columns = [column for column in before.columns if column != key]
    text = lambda side: F.array(*[F.col(f"{side}.{column}").cast("string") for column in columns])
    both = before.alias("b").join(after.alias("a"), F.col(f"b.{key}") == F.col(f"a.{key}"), "full")
    values = F.filter(F.arrays_zip(F.array(*map(F.lit, columns)).alias("name"), text("b").alias("old"), text("a").alias("new")),
                      lambda value: ~value["old"].eqNullSafe(value["new"]))
    missing = F.array(F.struct(*[F.lit(None).cast("string").alias(part) for part in ("name", "old", "new")]))
    kept = F.col(f"b.{key}").isNotNull() & F.col(f"a.{key}").isNotNull()
    change = F.when(kept, "updated").when(F.col(f"a.{key}").isNull(), "deleted").otherwise("inserted")
    return (both.select(F.coalesce(f"b.{key}", f"a.{key}").alias("row_id"), change.alias("change"),
                        F.explode(F.when(kept, values).otherwise(missing)).alias("_value"))
            .select(F.lit(name).alias("table_name"), "row_id", "change", F.col("_value.name").alias("column_name"),
                    F.col("_value.old").alias("old_value"), F.col("_value.new").alias("new_value")))


def store_changes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply desk events, pay old fines and delete students with an impossible
    year, and tell what this changed in students, loans and fines. Only the two
    ends count. The tables from before the run stay readable as the version that
    the store had."""
    path = output_store(spark, "store_changes", store)
    before = Store(spark, root, path)
    for job in (circulation.apply_desk_events, circulation.pay_fines, circulation.delete_cascade):
        job(spark, root, path)
    after = Store(spark, root, path)
    changes = [changed_values(name, before.read(name), after.read(name)) for name in ("students", "loans", "fines")]
    return io.materialise(reduce(DataFrame.unionByName, changes), path, "store_changes")


def migrate_catalogue(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Move the catalogue into the circulation schema, whose years are numbers.

    ``fits`` says which rules a book keeps: those of the circulation scripts,
    only those of the service, which asks for no more than a title, or none. The
    first form the table ``catalogue``; the others go unchanged, with the reason,
    to ``catalogue_quarantine``.
    """
    tables = opened(spark, root, "migrate_catalogue", store)
    books = tables.read("books")
    fits = (F.when(F.col("reject_reason").isNull(), "scripts").when(F.col("title").isNotNull(), "service").otherwise("none"))
    judged = io.materialise(books.withColumn("reject_reason", integrity.first_failure("books", books)).withColumn("fits", fits),
                            tables.path, "judged_books")
    year = F.when(F.col("fits") == "scripts", integer_text("publication_year")).cast("int").alias("publication_year")
    moved = judged.select("book_id", "title", "author", "category", year, "image_url", "fits", "reject_reason")
    io.write_table(moved.filter(F.col("fits") == "scripts").drop("fits", "reject_reason"), tables.path, "catalogue")
    io.write_table(judged.filter(F.col("fits") != "scripts"), tables.path, "catalogue_quarantine")
    return moved


def repair_review_book_ids(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Give every review the catalogue's own spelling of its book id, so that
    '007' and '7' count as one book. Ids that name no book stay as they are.
    Writes the reviews, each once, and returns what became of their ids."""
    tables = opened(spark, root, "repair_review_book_ids", store)
    known = tables.read("books").select(F.col("book_id").alias("_number")).distinct().withColumn("_known", F.lit(True))
    stored = distinct_reviews(tables.read("reviews"))
    # Ids are looked up once each, so a much-reviewed book is no hot key of the catalogue join.
    named = (stored.select("book_id").distinct().withColumn("_number", resolve.catalogue_number("book_id"))
             .join(known, "_number").select("book_id", F.col("_number").cast("string").alias("_named")))
    found = io.materialise(stored.join(named, "book_id", "left"), tables.path, "reviews_with_books")
    new = F.coalesce("_named", "book_id")
    tables.commit({"reviews": found.withColumn("book_id", new).drop("_named")})
    outcome = F.when(F.col("_named").isNull(), "orphan").when(F.col("_named") == F.col("book_id"), "kept").otherwise("repaired")
    return found.select("review_id", F.col("book_id").alias("old_book_id"), new.alias("new_book_id"), outcome.alias("outcome"))
