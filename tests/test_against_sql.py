"""Each job against its DuckDB restatement, on the smallest scale and on odd rows."""

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from pnlcast.plans import forecast_jobs, mart_jobs, report_jobs, table_jobs
from pnlcast.plans.sql import available, load_sql

HELPERS = {"slice_series"}
MODULES = (mart_jobs, report_jobs, table_jobs, forecast_jobs)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def norm(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, np.integer):
        return int(v)
    return v


def duck(scale):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(data_dir(scale), "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", [n for n in available() if n not in HELPERS])
def test_job_matches_sql(spark, scale, name):
    df = job(name)(spark, data_dir(scale))
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
    res = duck(scale).sql(load_sql(name))
    want = sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=repr)
    assert list(df.columns) == list(res.columns)
    assert got == want
