"""Each reference SQL file, run in DuckDB over the same tables, equals its Spark job."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from clickflow.plans import model, monitoring, quality, revenue

SQL_DIR = Path(__file__).resolve().parent.parent / "clickflow" / "plans" / "sql"
TABLES = ("clickstream_raw", "event_log", "metrics_history", "alerts_history")
JOB_MODULES = (model, revenue, quality, monitoring)


def _job(name):
    for mod in JOB_MODULES:
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("sql_file", sorted(p.name for p in SQL_DIR.glob("*.sql")))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_sql_matches_job(spark, data_root, sql_file, folder_name):
    folder = f"{data_root}/{folder_name}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    name = sql_file[: -len(".sql")]
    cur = con.execute((SQL_DIR / sql_file).read_text())
    cols = [d[0] for d in cur.description]
    want = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)
    got_df = _job(name)(spark, folder)
    assert got_df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    assert got == want
