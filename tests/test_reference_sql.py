"""Queries compared with their reference SQL run by DuckDB over the same tables."""

import datetime as dt
import decimal
from collections import Counter

import duckdb
import pytest

from carepulse.plans import queries as Q
from carepulse.plans.sql import reference_sql

TABLES = ["tweet_rows", "feed_pages", "export_files", "ner_lexicon", "word_vectors", "model_weights"]
NAMES = sorted(n for n in reference_sql() if hasattr(Q, n))


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def con(table_dir):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{table_dir}/{t}.parquet'")
    return c


@pytest.mark.parametrize("name", NAMES)
def test_query_equals_reference(spark, table_dir, con, name):
    df = getattr(Q, name)(spark, table_dir)
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    rel = con.sql(reference_sql()[name])
    want = Counter(tuple(norm(x) for x in r) for r in rel.fetchall())
    assert got == want
