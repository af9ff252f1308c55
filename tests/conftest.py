import math
import os
import tempfile

import pytest

from pipewright.session import build_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "pipewright-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pw-ckpt-"))
    session.conf.set("spark.pipewright.outputDir", tempfile.mkdtemp(prefix="pw-out-"))
    yield session
    session.stop()


def duck_rows(data_dir, sql, tables=("listings",)):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-6, abs_=1e-6):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, data_dir, sql, tables=("listings",), rel=1e-6, abs_=1e-6):
    """The Spark result equals the DuckDB statement of it as a multiset, within float tolerance."""
    cols, expected = duck_rows(data_dir, sql, tables)
    got_rows = df.collect()
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(r) for r in got_rows]
    assert len(got) == len(expected), (len(got), len(expected))
    key = lambda r: tuple("" if v is None else str(_norm(v)) for v in r)
    got_s = sorted(got, key=key)
    exp_s = sorted(expected, key=key)
    for g, e in zip(got_s, exp_s):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, e)), (g, e)
