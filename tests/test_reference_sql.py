"""Each query with a reference statement returns the statement's rows."""

import datetime as dt
import math
import os

import duckdb
import pytest

from gradwell import jobs
from gradwell.reference_sql import reference_sql

TABLES = ["libsvm_lines", "entry_lines", "rating_lines", "rating_log", "model_weights", "user_factors",
          "item_factors", "train_runs"]
STATEMENTS = reference_sql()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}") + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def _duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    cols, expected = _duck_rows(folder, STATEMENTS[name])
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == cols
    got = sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in row) for row in expected), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)
