import os
import tempfile

from pyspark.sql import functions as F

from folio import streaming
from folio.operators import desk, oplog, reviews
from folio.plans import ingest as ingest_jobs
from folio.sources.tables import batch_numbers, read_table
from folio.streaming.jobs import BatchedState, _fresh


def _split_feed(spark, root, name, key, parts=3):
    """Write a feed's rows into ``parts`` files in key order (first half, then the rest)."""
    df = read_table(spark, root, name)
    # Quantiles need a number: timestamps split on their microseconds.
    numeric = dict(df.dtypes)[key] != "timestamp"
    keyed = df.withColumn("_k", F.col(key) if numeric else F.unix_micros(F.col(key)))
    folder = tempfile.mkdtemp(prefix=f"feed-{name}-")
    bounds = keyed.approxQuantile("_k", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    files = []
    for i in range(parts):
        part = keyed
        if edges[i] is not None:
            part = part.filter(F.col("_k") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("_k") <= edges[i + 1])
        path = os.path.join(folder, f"part{i}")
        part.drop("_k").coalesce(1).write.parquet(path)
        files.append(path)
    return folder, files


def _feed_dir(files, upto):
    """A folder holding the first ``upto`` part files as one stream source."""
    src = tempfile.mkdtemp(prefix="src-")
    for i, f in enumerate(files[:upto]):
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.link(os.path.join(f, name), os.path.join(src, f"p{i}-{name}"))
    return src


def _grow(src, files, frm, to):
    for i in range(frm, to):
        for name in os.listdir(files[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(files[i], name), os.path.join(src, f"p{i}-{name}"))


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, x) for x in r))


def test_operation_log_stream_equals_batch_after_restart(spark, sf0001):
    _, files = _split_feed(spark, sf0001, "api_calls", "call_id")
    store = tempfile.mkdtemp(prefix="store-")
    src = _feed_dir(files, 1)
    streaming.stream_operation_log(spark, sf0001, store=store, source=src, max_files_per_trigger=1)
    _grow(src, files, 1, 3)
    # Redeliver the first file: the stream must add nothing for it.
    _grow(src, files[:1] * 3, 2, 3)
    out = streaming.stream_operation_log(spark, sf0001, store=store, source=src, max_files_per_trigger=1)
    batch = oplog.operation_log(read_table(spark, sf0001, "api_calls"))
    assert _rows(out, "call_id") == _rows(batch.select(*out.columns), "call_id")


def test_checkout_guard_stream_equals_batch(spark, sf0001):
    _, files = _split_feed(spark, sf0001, "loan_events", "event_id")
    store = tempfile.mkdtemp(prefix="store-")
    src = _feed_dir(files, 2)
    streaming.stream_checkout_guard(spark, sf0001, store=store, source=src, max_files_per_trigger=1)
    _grow(src, files, 2, 3)
    out = streaming.stream_checkout_guard(spark, sf0001, store=store, source=src, max_files_per_trigger=1)
    events = read_table(spark, sf0001, "loan_events")
    batch = desk.checkout_decisions(desk.judge_events(events, read_table(spark, sf0001, "loans")))
    assert _rows(out, "event_id") == _rows(batch, "event_id")
    assert out.count() == events.filter("kind = 'checkout'").select("event_id").distinct().count()


def test_checkout_guard_judges_late_events(spark, sf0001):
    # made-up events of three books that no stored loan names
    a, b, c = 10**9, 10**9 + 1, 10**9 + 2
    arrivals = [
        [(5, "checkout", 901, a), (9, "checkout", 902, a), (6, "return", 905, b), (10, "checkout", 907, c)],
        [(7, "return", 901, a), (8, "checkout", 903, a), (4, "checkout", 905, b), (2, "return", 907, c)],
        [(5, "checkout", 901, a), (7, "return", 901, a), (12, "checkout", 904, a), (13, "checkout", 906, b),
         (14, "checkout", 908, c)],
    ]
    store, src = tempfile.mkdtemp(prefix="store-"), tempfile.mkdtemp(prefix="src-")
    schema = read_table(spark, sf0001, "loan_events").schema
    for rows in arrivals:
        made = spark.createDataFrame(rows, "event_id long, kind string, loan_id long, book_id long")
        made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                      for f in schema]).coalesce(1).write.mode("append").parquet(src)
        out = streaming.stream_checkout_guard(spark, sf0001, store=store, source=src)
    assert sorted((r.event_id, r.accepted) for r in out.collect()) == [
        (4, True), (5, True), (8, True), (9, False), (10, True), (12, False), (13, True), (14, False)]


def test_rating_stream_equals_batch_over_remaining_reviews(spark, sf0001):
    _, files = _split_feed(spark, sf0001, "reviews", "created_at")
    store = tempfile.mkdtemp(prefix="store-")
    src = _feed_dir(files, 1)
    streaming.stream_rating_summary(spark, sf0001, store=store, source=src, max_files_per_trigger=1)
    _grow(src, files, 1, 3)
    dels = os.path.join(store, "deletions")
    out = streaming.stream_rating_summary(spark, sf0001, store=store, source=src, deletions=dels,
                                          max_files_per_trigger=1)
    rv, dl = read_table(spark, sf0001, "reviews"), read_table(spark, sf0001, "review_deletions")
    batch = reviews.book_rating_summary(reviews.apply_review_deletions(dl, rv))
    got = {r.book_id: (r.avg_rating, r.review_count) for r in out.collect()}
    want = {r.book_id: (r.avg_rating, r.review_count) for r in batch.collect()}
    for b, v in got.items():
        assert v == want.get(b, (None, 0)), b
    assert set(want) <= set(got)


def test_review_ingest_stream_equals_batch(spark, sf0001):
    _, files = _split_feed(spark, sf0001, "review_submissions", "submission_id", parts=2)
    store = tempfile.mkdtemp(prefix="store-")
    src = _feed_dir(files, 1)
    streaming.stream_ingest_reviews(spark, sf0001, store=store, source=src)
    _grow(src, files, 1, 2)
    _grow(src, files[:1] * 2, 1, 2)
    out = streaming.stream_ingest_reviews(spark, sf0001, store=store, source=src)
    batch = ingest_jobs.ingest_review_submissions(spark, sf0001, store=tempfile.mkdtemp(prefix="store-"))
    assert _rows(out, "submission_id") == _rows(batch, "submission_id")


def test_redelivered_rows_are_known_without_a_broadcast(spark, tmp_path):
    seen = f"{tmp_path}/seen"
    spark.range(10).write.parquet(f"{seen}/batch_id=0")
    fresh = _fresh(spark.range(5, 15), "id", 1, seen)
    assert "Broadcast" not in fresh._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.id for r in fresh.collect()) == [10, 11, 12, 13, 14]


def test_book_ingest_stream_equals_batch(spark, sf0001):
    _, files = _split_feed(spark, sf0001, "book_submissions", "submission_id")
    store = tempfile.mkdtemp(prefix="store-")
    src = _feed_dir(files, 1)
    streaming.stream_ingest_book_submissions(spark, sf0001, store=store, source=src, max_files_per_trigger=1)
    _grow(src, files, 1, 3)
    out = streaming.stream_ingest_book_submissions(spark, sf0001, store=store, source=src, max_files_per_trigger=1)
    batch = ingest_jobs.ingest_book_submissions(spark, sf0001, store=tempfile.mkdtemp(prefix="store-"))
    assert _rows(out, "submission_id") == _rows(batch, "submission_id")


def test_batches_write_their_changes_alone(spark, tmp_path):
    total = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    rows = lambda pairs: spark.createDataFrame(pairs, "k long, n long")
    state = BatchedState(spark, str(tmp_path / "s"), "k long, n long", total, rows([(i, 1) for i in range(100)]))
    expected, copies = {i: 1 for i in range(100)}, []
    for batch in range(12):
        changes = [((batch * 7 + i) % 120, 1) for i in range(20)]
        for _ in range(1 + (batch == 5)):   # one batch is replayed
            state.add(batch, rows(changes))
        for key, n in changes:
            expected[key] = expected.get(key, 0) + n
        copies.append(len(batch_numbers(spark, str(tmp_path / "s/whole"))))
        assert dict(map(tuple, state.now().collect())) == expected
        if batch == 3:
            before = dict(expected)
    assert dict(map(tuple, state.before(4).collect())) == before
    assert copies[0] == 0 and copies[-1] == 2
