"""Each job that has reference SQL returns the same rows as DuckDB running
that SQL over the same tables. The odd tables carry nulls, repeated rows and
repeated keys, which is where the two most easily part ways."""

import datetime
import decimal
import glob
import os

import duckdb
import pytest

from folio.plans import catalogue, circulation, ingest, term
from folio.sql import oracle_queries

SQL = oracle_queries()


def _job(name):
    for module in (catalogue, circulation, ingest, term):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def duck(odd):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(odd, "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    yield con
    con.close()


def test_every_statement_names_a_job():
    for name in SQL:
        assert callable(_job(name))


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, odd, duck, name):
    got = _rows(_job(name)(spark, odd).collect())
    want = _rows(duck.sql(SQL[name]).fetchall())
    assert got == want
