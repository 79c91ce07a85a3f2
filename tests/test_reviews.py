import datetime as dt

from folio.operators import reviews
from folio.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _reviews(spark, rows):
    full = [(rid, bid, "r", "", rating, T0 + dt.timedelta(minutes=m)) for rid, bid, rating, m in rows]
    return spark.createDataFrame(full, SCHEMAS["reviews"])


def _rid(i):
    return f"{i:024x}"


def test_summary_counts_copies_once_and_rounds_like_python(spark):
    rows = [(_rid(i), "1", r, i) for i, r in enumerate([3, 2, 2, 2, 2, 2, 3, 1])]  # 17/8
    rows += [(_rid(100), "1", 5, 100)]
    rows = rows[:8] + [rows[0]]  # a repeated copy of the first document
    got = {r.book_id: (r.avg_rating, r.review_count) for r in reviews.book_rating_summary(_reviews(spark, rows)).collect()}
    assert got == {"1": (2.12, 8)}


def test_top_rated_orders_by_unrounded_mean(spark):
    rows = []
    # Book "a": 2 reviews averaging 4.5; "b": 200 reviews averaging 4.495; "c": 1 review of 5.
    rows += [(_rid(1), "a", 4, 1), (_rid(2), "a", 5, 2)]
    rows += [(_rid(10 + i), "b", 5 if i < 99 else 4, i) for i in range(100)]
    rows += [(_rid(500), "c", 5, 3), (_rid(501), "007", 1, 4), (_rid(502), "7", 1, 5)]
    books = spark.createDataFrame([(7, "Seven", "x", None, None, None)], SCHEMAS["books"])
    df = _reviews(spark, rows)
    top = reviews.top_rated_books(df, books, limit=3, min_reviews=1).collect()
    assert [r.book_id for r in top] == ["c", "b", "a"]
    assert [r.rank for r in top] == [1, 2, 3]
    assert reviews.top_rated_books(df, books, limit=0, min_reviews=2).count() == 1
    assert reviews.top_rated_books(df, books, limit=99, min_reviews=0).count() == 5
    low = {r.book_id: r.title for r in reviews.top_rated_books(df, books, limit=50).collect()}
    assert low["7"] == low["007"] == "Seven" and low["a"] == "Book a"


def test_latest_reviews_limits(spark):
    rows = [(_rid(i), "9" if i % 2 else "8", 3, i) for i in range(30)]
    df = _reviews(spark, rows)
    books = spark.createDataFrame([(9, "Nine", "x", None, None, None)], SCHEMAS["books"])
    reqs = spark.createDataFrame([
        (1, "9", None, None), (2, None, "Nine", "3"), (3, None, None, "0"), (4, "8", None, "-2"),
        (5, "9", None, "abc"), (6, None, "zzz", "2"), (7, "8", None, "500"),
    ], "lookup_id long, book_id string, title string, limit_arg string")
    got = {}
    for r in reviews.latest_reviews(reqs, df, books).collect():
        got.setdefault(r.lookup_id, []).append((r.position, r.review_id))
    nine = [_rid(i) for i in reversed(range(30)) if i % 2]
    eight = [_rid(i) for i in reversed(range(30)) if not i % 2]
    everyone = [_rid(i) for i in reversed(range(30))]
    assert [x for _, x in sorted(got[1])] == nine
    assert [x for _, x in sorted(got[2])] == nine[:3]
    assert [x for _, x in sorted(got[3])] == everyone
    assert [x for _, x in sorted(got[4])] == eight[:2]
    assert 5 not in got
    assert [x for _, x in sorted(got[6])] == everyone[:2]
    assert [x for _, x in sorted(got[7])] == eight


def test_unlimited_listings_span_chunks(spark, monkeypatch):
    monkeypatch.setattr(reviews, "LISTING_CHUNK", 4)
    rows = [(_rid(i), "9" if i % 3 else "8", 3, i) for i in range(23)]
    rows.append(rows[5])  # a repeated copy counts once
    df = _reviews(spark, rows)
    books = spark.createDataFrame([(9, "Nine", "x", None, None, None)], SCHEMAS["books"])
    reqs = spark.createDataFrame([(1, "9", None, "0"), (2, None, None, "0"), (3, "8", None, "0"), (4, "5", None, "0")],
                                 "lookup_id long, book_id string, title string, limit_arg string")
    got = {}
    for r in reviews.latest_reviews(reqs, df, books).collect():
        got.setdefault(r.lookup_id, []).append((r.position, r.review_id))
    newest = list(reversed(range(23)))
    assert sorted(got[1]) == list(enumerate([_rid(i) for i in newest if i % 3], 1))
    assert sorted(got[2]) == list(enumerate([_rid(i) for i in newest], 1))
    assert sorted(got[3]) == list(enumerate([_rid(i) for i in newest if not i % 3], 1))
    assert 4 not in got


def test_delete_outcomes(spark):
    df = _reviews(spark, [(_rid(1), "1", 3, 1), (_rid(1), "1", 3, 1), (_rid(2), "1", 4, 2)])
    dels = spark.createDataFrame([
        (1, T0, _rid(1).upper()), (2, T0 + dt.timedelta(1), _rid(1)), (3, T0, _rid(1) + " "),
        (4, T0, "f" * 24), (5, T0, "xyz"),
    ], SCHEMAS["review_deletions"])
    got = {r.deletion_id: (r.review_id, r.outcome) for r in reviews.delete_reviews(dels, df).collect()}
    assert got == {1: (_rid(1), "deleted"), 2: (_rid(1), "absent"), 3: (None, "invalid"),
                   4: ("f" * 24, "absent"), 5: (None, "invalid")}
    left = reviews.apply_review_deletions(dels, df).collect()
    assert [r.review_id for r in left] == [_rid(2)]
