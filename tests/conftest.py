import math
import os
import tempfile

import duckdb
import pytest

from eventlab.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="eventlab-test-ckpt-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder():
    return data_dir("sf0.01")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("event_log", "landing_rows", "prediction_log", "model_runs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_frames_match(spark_rows, duck_rows, columns, key, rel=1e-9):
    """Compare row sets by key; values equal, floats within ``rel``."""
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    idx = [columns.index(k) for k in key]

    def keyed(rows):
        out = {}
        for r in rows:
            k = tuple(_norm(r[i]) for i in idx)
            out.setdefault(k, []).append(r)
        return out

    left, right = keyed(spark_rows), keyed(duck_rows)
    assert set(left) == set(right)
    bad = []
    for k, rows in left.items():
        other = right[k]
        assert len(rows) == len(other), k
        for r, o in zip(rows, other):
            for i, c in enumerate(columns):
                if not _close(r[i], o[i], rel):
                    bad.append((k, c, r[i], o[i]))
    assert not bad, bad[:10]


def check_against_sql(spark_df, sql, folder, key, rel=1e-9):
    columns = spark_df.columns
    spark_rows = [tuple(r) for r in spark_df.collect()]
    con = duck(folder)
    rel_ = con.sql(sql)
    assert rel_.columns == columns, (rel_.columns, columns)
    duck_rows = rel_.fetchall()
    assert_frames_match(spark_rows, duck_rows, columns, key, rel)
    return len(spark_rows)
