"""Structured Streaming forms of the incremental jobs.

Each job reads its feed as a file stream with the declared schema, keeps its
progress in a checkpoint folder and writes to sinks that survive restarts:

* all jobs use ``foreachBatch`` with outputs keyed by batch id, so a replayed
  batch overwrites its own output instead of adding to it;
* redelivered rows are known from the output of earlier batches, and tables
  that batches change are kept as changes and an occasional whole copy, so
  neither memory nor a batch's writes grow with the stream's age.

``run`` drives a query with an ``availableNow`` trigger: everything present
in the source is processed, in as many micro-batches as
``max_files_per_trigger`` dictates, and the query stops. Running it again
with the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions.numeric import rating_average
from folio.operators import desk, ingest, oplog, reviews
from folio.operators.lending import max_id
from folio.plans.common import load, output_store
from folio.plans.ingest import review_ingest_rows
from folio.sources import tables as io
from folio.sources.payloads import parse_payloads
from folio.sources.schemas import SCHEMAS


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def feed(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table's Parquet files, with the declared schema.

    ``path`` is a folder the feed's files arrive in, or a single file, which
    is then watched inside its parent folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_dir(spark, path):
        parent, _, base = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(path)


def run(writer) -> None:
    """Start a configured ``DataStreamWriter`` with an availableNow trigger
    and wait until the available input is processed."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _paths(spark: SparkSession, job: str, store: str | None) -> tuple[str, str]:
    out = output_store(spark, job, store)
    return out, f"{out}/_checkpoints"


# ------------------------------------------------------------ operation log

def _batch_dir(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}"


def _fresh(batch: DataFrame, key: str, batch_id: int, *folders: str) -> DataFrame:
    """Rows of a micro-batch, each key once, that no earlier one has written to
    ``folders``. Keys rise with time, so only files that reach up to the batch's
    own keys are read, and nothing is kept for keys gone by."""
    spark = batch.sparkSession
    once = batch.dropDuplicates([key])
    oldest = batch.agg(F.min(key)).first()[0]
    schema = T.StructType([batch.schema[key], T.StructField("batch_id", T.LongType())])
    for folder in folders:
        if io._exists(spark, folder):
            seen = spark.read.schema(schema).parquet(folder).filter(
                (F.col("batch_id") < batch_id) & (F.col(key) >= F.lit(oldest))).select(key)
            once = once.join(seen.hint("merge"), key, "left_anti")
    return once


def stream_operation_log(spark: SparkSession, root: str, store: str | None = None, source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the operation log current as call records arrive; a redelivered
    call that the log already has adds nothing."""
    out, ckpt = _paths(spark, "stream_operation_log", store)
    calls = feed(spark, source or io.table_path(root, "api_calls"), "api_calls", max_files_per_trigger)
    log = f"{out}/op_logs"

    def each(batch: DataFrame, batch_id: int) -> None:
        oplog.log_entries(_fresh(batch, "call_id", batch_id, log)).write.mode("overwrite").parquet(_batch_dir(log, batch_id))

    run(calls.writeStream.foreachBatch(each).option("checkpointLocation", f"{ckpt}/op_logs"))
    if not io._exists(spark, log):
        return spark.createDataFrame([], SCHEMAS["op_logs"])
    return spark.read.schema(SCHEMAS["op_logs"]).parquet(log).select(*SCHEMAS["op_logs"].names)


# ----------------------------------------------------------- review ingest

def stream_ingest_reviews(spark: SparkSession, root: str, store: str | None = None, source: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate review submissions as they arrive; accepted reviews and
    rejected submissions go to separate sinks, one folder per batch."""
    out, ckpt = _paths(spark, "stream_ingest_reviews", store)
    t = load(spark, root, "books", "reviews")
    books, existing = t["books"], t["reviews"]
    subs = feed(spark, source or io.table_path(root, "review_submissions"), "review_submissions",
                max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        fresh = _fresh(batch, "submission_id", batch_id, f"{out}/accepted", f"{out}/rejected")
        rows = review_ingest_rows(ingest.ingest_reviews(fresh, books), fresh, existing).cache()
        rows.filter(F.col("reject_reason").isNull()).select(
            "submission_id", *SCHEMAS["reviews"].names).write.mode("overwrite").parquet(
            _batch_dir(f"{out}/accepted", batch_id))
        rows.filter(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(
            _batch_dir(f"{out}/rejected", batch_id))
        rows.unpersist()

    run(subs.writeStream.foreachBatch(each).option("checkpointLocation", f"{ckpt}/reviews"))
    cols = ["submission_id", "review_id", "book_id", "created_at", "reject_reason"]
    parts = []
    for sink in ("accepted", "rejected"):
        path = f"{out}/{sink}"
        if io._exists(spark, path):
            df = spark.read.parquet(path)
            parts.append(df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                                     for c in cols]))
    if not parts:
        return spark.createDataFrame([], "submission_id long, review_id string, book_id string, "
                                         "created_at timestamp, reject_reason string")
    result = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return result.select(F.col("submission_id").cast("long"), F.col("review_id").cast("string"),
                         F.col("book_id").cast("string"), F.col("created_at").cast("timestamp"),
                         F.col("reject_reason").cast("string"))


# ---------------------------------------------------- state between batches

class BatchedState:
    """A table that micro-batches change, kept as a whole copy and the changes of
    the batches since. ``merge`` puts the rows of both together.

    A batch writes its changes alone. Once these outgrow the last copy, a new
    one is written, so all that is ever written stays in proportion to the
    changes. A replayed batch sees what it saw the first time and overwrites its
    own output. ``first`` is the table before any batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, merge: Callable[[DataFrame], DataFrame],
                 first: DataFrame | None = None):
        self.spark, self.folder, self.schema, self.merge = spark, folder, schema, merge
        self.first = spark.createDataFrame([], schema) if first is None else first

    def _parts(self, batch_id: int | None) -> tuple[DataFrame, DataFrame | None]:
        """The last copy before a batch, and the changes since."""
        copies, changes = ([number for number in io.batch_numbers(self.spark, f"{self.folder}/{kind}")
                            if batch_id is None or number < batch_id] for kind in ("whole", "changes"))
        read = lambda kind, numbers: self.spark.read.schema(self.schema).parquet(
            *[_batch_dir(f"{self.folder}/{kind}", number) for number in numbers])
        since = [number for number in changes if number > max(copies, default=-1)]
        return read("whole", [max(copies)]) if copies else self.first, read("changes", since) if since else None

    def before(self, batch_id: int | None) -> DataFrame:
        whole, changes = self._parts(batch_id)
        return self.merge(whole if changes is None else whole.unionByName(changes))

    def now(self) -> DataFrame:
        return self.before(None)

    def add(self, batch_id: int, changes: DataFrame) -> None:
        changes.write.mode("overwrite").parquet(_batch_dir(f"{self.folder}/changes", batch_id))
        whole, since = self._parts(batch_id + 1)
        if since is not None and since.count() > whole.count():
            self.before(batch_id + 1).write.mode("overwrite").parquet(_batch_dir(f"{self.folder}/whole", batch_id))


# ----------------------------------------------------------- rating totals

def rating_changes(spark: SparkSession, root: str, out: str) -> str:
    """Write the deletions that removed a stored review as rating changes
    (sign -1) and return their folder."""
    t = load(spark, root, "review_deletions", "reviews")
    deleted = reviews.delete_reviews(t["review_deletions"], t["reviews"]).filter(F.col("outcome") == "deleted")
    docs = reviews.distinct_reviews(t["reviews"]).select("review_id", "book_id", "rating")
    path = f"{out}/deletions"
    deleted.select("review_id").join(docs, "review_id").select(
        "review_id", "book_id", "rating", F.lit(-1).alias("sign")).write.mode("overwrite").parquet(path)
    return path


CHANGE_SCHEMA = T.StructType([T.StructField("review_id", T.StringType()), T.StructField("book_id", T.StringType()),
                              T.StructField("rating", T.IntegerType()), T.StructField("sign", T.IntegerType())])


def stream_rating_summary(spark: SparkSession, root: str, store: str | None = None, source: str | None = None,
                          deletions: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every book's average and count current as reviews are added and
    deleted. Each review id adds once and is removed at most once."""
    out, ckpt = _paths(spark, "stream_rating_summary", store)
    dels = deletions or rating_changes(spark, root, out)
    adds = feed(spark, source or io.table_path(root, "reviews"), "reviews", max_files_per_trigger).select(
        "review_id", "book_id", "rating", F.lit(1).alias("sign"))
    removes = spark.readStream.schema(CHANGE_SCHEMA).parquet(dels)
    totals = BatchedState(spark, f"{out}/totals", "book_id string, total long, review_count long", lambda rows: rows.groupBy(
        "book_id").agg(F.sum("total").alias("total"), F.sum("review_count").alias("review_count")))

    def each(batch: DataFrame, batch_id: int) -> None:
        fresh = [_fresh(batch.filter(F.col("sign") == sign), "review_id", batch_id, f"{out}/{seen}")
                 for sign, seen in ((1, "added"), (-1, "removed"))]
        changes = fresh[0].unionByName(fresh[1]).cache()
        totals.add(batch_id, changes.groupBy("book_id").agg(
            F.sum(F.col("sign") * F.col("rating")).cast("long").alias("total"), F.sum("sign").cast("long").alias("review_count")))
        for sign, seen in ((1, "added"), (-1, "removed")):
            changes.filter(F.col("sign") == sign).select("review_id").sort("review_id").write.mode("overwrite").parquet(
                _batch_dir(f"{out}/{seen}", batch_id))
        changes.unpersist()

    run(adds.unionByName(removes).writeStream.foreachBatch(each).option("checkpointLocation", f"{ckpt}/ratings"))
    return totals.now().select("book_id", rating_average(F.col("total"), F.col("review_count")).alias("avg_rating"), "review_count")


# ------------------------------------------------------------- book ingest

def stream_ingest_book_submissions(spark: SparkSession, root: str, store: str | None = None,
                                   source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest book submissions as they arrive, numbering inserted books after
    the catalogue's maximum across all batches.

    A small ledger records the last id each batch used; a batch starts after
    the ledger's entries for earlier batches, so a replayed batch reuses its
    own ids and never shifts another's.
    """
    out, ckpt = _paths(spark, "stream_ingest_book_submissions", store)
    base = max_id(io.read_table(spark, root, "books"), "book_id")
    subs = feed(spark, source or io.table_path(root, "book_submissions"), "book_submissions", max_files_per_trigger)
    ledger = f"{out}/ledger"

    def each(batch: DataFrame, batch_id: int) -> None:
        start = base
        if io._exists(spark, ledger):
            prior = spark.read.parquet(ledger).filter(F.col("batch_id") < batch_id).agg(F.max("last_id")).first()[0]
            start = max(base, prior or base)
        outcomes = ingest.book_outcomes(parse_payloads(batch)).cache()
        inserted = outcomes.filter(F.col("outcome") == "inserted")
        numbered = ingest.assign_ids(inserted, ["submission_id", "item_index"], start).cache()
        items = outcomes.alias("o").join(
            numbered.select("submission_id", "item_index", "book_id").alias("n"),
            (F.col("o.submission_id") == F.col("n.submission_id")) & F.col("o.item_index").eqNullSafe(F.col("n.item_index")),
            "left").select("o.submission_id", "o.item_index", "o.outcome", "o.reason", "n.book_id")
        items.write.mode("overwrite").parquet(_batch_dir(f"{out}/items", batch_id))
        numbered.select(*SCHEMAS["books"].names[:3], F.lit(None).cast("string").alias("category"),
                        "publication_year", "image_url").write.mode("overwrite").parquet(
            _batch_dir(f"{out}/books", batch_id))
        outcomes.filter(F.col("outcome") == "rejected").write.mode("overwrite").parquet(
            _batch_dir(f"{out}/quarantine", batch_id))
        last = numbered.agg(F.max("book_id")).first()[0] or start
        spark.createDataFrame([(batch_id, last)], "batch_id long, last_id long").write.mode("overwrite") \
            .parquet(_batch_dir(ledger, batch_id))
        outcomes.unpersist()
        numbered.unpersist()

    run(subs.writeStream.foreachBatch(each).option("checkpointLocation", f"{ckpt}/books"))
    if not io._exists(spark, f"{out}/items"):
        return spark.createDataFrame([], "submission_id long, item_index int, outcome string, reason string, "
                                         "book_id long")
    return spark.read.parquet(f"{out}/items").select("submission_id", "item_index", "outcome", "reason", "book_id")


# ----------------------------------------------------------- checkout guard

GUARD_OUTPUT = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("loan_id", T.LongType()),
    T.StructField("book_id", T.LongType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("reject_reason", T.StringType())])
#: ``opened_by`` is the checkout event that opened the loan, null for a stored loan.
#: ``n`` is 1 for an open loan, and in changes 1 for opening and -1 for closing one.
OPEN_LOANS = "book_id long, loan_id long, opened_by long, n long"


def _still_open(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("book_id", "loan_id").agg(F.max("opened_by").alias("opened_by"), F.sum("n").alias("n"))
            .filter(F.col("n") > 0).withColumn("n", F.lit(1).cast("long")))


def _judged_before(spark: SparkSession, folder: str, schema: T.StructType, batch_id: int, oldest: int | None
                   ) -> DataFrame:
    """Rows that batches before ``batch_id`` wrote for events from ``oldest``
    on. Parquet statistics skip the older files of a feed that is in order."""
    if not io._exists(spark, folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(folder)
    return rows.filter((F.col("batch_id") < batch_id) & (F.col("event_id") >= F.lit(oldest))).drop("batch_id")


def _same_loan(one: str, other: str):
    return (F.col(f"{one}.book_id").eqNullSafe(F.col(f"{other}.book_id"))
            & F.col(f"{one}.loan_id").eqNullSafe(F.col(f"{other}.loan_id")))


def stream_checkout_guard(spark: SparkSession, root: str, store: str | None = None, source: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """One open loan per book over a stream of checkouts and returns.

    The state is tables in the output folder: the open loans (first the stored
    ones), of which a micro-batch writes only what it changes, the decisions and
    the returns. A
    micro-batch skips the events that already have a decision or a stored
    return, judges the rest with the batch judge (joins and pointer doubling,
    so a hot book spans many tasks), and writes its results under its batch
    id. A replayed batch reads the same prior state and overwrites its own
    output, so a stop and resume changes nothing.

    Decisions are final. An event that arrives after later ones is judged
    against the loans open by then. A return ends only a loan that was opened
    before it by event id, also if the return arrived first.
    """
    out, ckpt = _paths(spark, "stream_checkout_guard", store)
    state = f"{out}/state"
    stored_open = (io.read_table(spark, root, "loans").filter(F.col("returned_on").isNull())
                   .select("book_id", "loan_id").distinct()
                   .select("*", F.lit(None).cast("long").alias("opened_by"), F.lit(1).cast("long").alias("n")))
    loans_out = BatchedState(spark, f"{state}/open", OPEN_LOANS, _still_open, stored_open)
    events = feed(spark, source or io.table_path(root, "loan_events"), "loan_events", max_files_per_trigger)
    event_schema = T.StructType(desk.DECISION_SCHEMA.fields[:len(desk.EVENT_COLUMNS)])
    is_checkout = F.col("kind").eqNullSafe("checkout")

    def each(batch: DataFrame, batch_id: int) -> None:
        open_loans = loans_out.before(batch_id).cache()
        ev = batch.select(*desk.EVENT_COLUMNS).dropDuplicates(["event_id"])
        oldest = batch.agg(F.min("event_id")).first()[0]
        decisions = _judged_before(spark, f"{out}/decisions", GUARD_OUTPUT, batch_id, oldest)
        returns = _judged_before(spark, f"{state}/returns", event_schema, batch_id, oldest)
        judged = decisions.select("event_id").unionByName(returns.select("event_id"))
        fresh = ev.join(judged, "event_id", "left_anti").select(*desk.EVENT_COLUMNS).cache()
        # Returns that arrived before the checkout they follow.
        opening = fresh.filter(is_checkout).groupBy("book_id", "loan_id").agg(F.min("event_id").alias("_from"))
        early = returns.alias("r").join(
            opening.alias("c"), _same_loan("r", "c") & (F.col("r.event_id") > F.col("c._from")), "left_semi")
        # A return older than the checkout that opened its loan does not end it.
        walk = fresh.unionByName(early).alias("e").join(
            open_loans.alias("o"), _same_loan("e", "o") & ~F.col("e.kind").eqNullSafe("checkout")
            & (F.col("e.event_id") < F.col("o.opened_by")), "left_anti")
        decided = desk.judge_events(walk, open_loans.withColumn("returned_on", F.lit(None).cast("date"))).cache()
        desk.checkout_decisions(decided).write.mode("overwrite").parquet(_batch_dir(f"{out}/decisions", batch_id))
        fresh.filter(~is_checkout).write.mode("overwrite").parquet(_batch_dir(f"{state}/returns", batch_id))
        # An accepted checkout opens its loan and an accepted return closes one.
        loans_out.add(batch_id, decided.filter("accepted").select(
            "book_id", "loan_id", F.when(is_checkout, F.col("event_id")).alias("opened_by"),
            F.when(is_checkout, 1).otherwise(-1).cast("long").alias("n")))
        open_loans.unpersist()
        decided.unpersist()
        fresh.unpersist()

    run(events.writeStream.foreachBatch(each).option("checkpointLocation", f"{ckpt}/guard"))
    if not io._exists(spark, f"{out}/decisions"):
        return spark.createDataFrame([], GUARD_OUTPUT)
    return spark.read.parquet(f"{out}/decisions").select(*GUARD_OUTPUT.names)
