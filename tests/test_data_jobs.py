"""Jobs whose result allows a margin or a choice, checked against exact answers."""

import duckdb
import pytest

from conftest import data_dir
from pnlcast.plans import report_jobs
from pnlcast.sources.tables import read_table
from test_hierarchy import walk

SCALE = "sf0.01"


def con(scale=SCALE):
    c = duckdb.connect()
    c.sql("SET TimeZone='UTC'")
    for t in ("pnl_fact", "contact", "bd_account", "key_account"):
        c.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir(scale)}/{t}.parquet'")
    return c


def test_latest_version_per_order(spark):
    got = {r.order_id: r.loaded_at.replace(tzinfo=None) for r in report_jobs.fact_order_latest_version(spark, data_dir(SCALE)).collect()}
    want = dict(con().sql("SELECT order_id, max(loaded_at)::TIMESTAMP FROM pnl_fact GROUP BY 1").fetchall())
    assert got == want


def test_active_users_within_bounds(spark):
    got = {(r.month, r.province): r.users for r in report_jobs.active_users_monthly_approx(spark, data_dir(SCALE)).collect()}
    exact = dict(
        ((m, p), n)
        for m, p, n in con().sql(
            "SELECT strftime(complete_date, '%Y-%m'), province, count(DISTINCT user_id) FROM pnl_fact "
            "WHERE complete_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' AND user_id IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n), k


def test_quantiles_rank_error(spark):
    rows = report_jobs.gsv_quantiles_by_service_approx(spark, data_dir(SCALE)).collect()
    from pnlcast.plans import mart_jobs

    values = {}
    for r in mart_jobs.fact_enriched(spark, data_dir(SCALE)).select("service_type", "gsv_excluded_vat").collect():
        if r.gsv_excluded_vat is not None:
            values.setdefault(r.service_type, []).append(r.gsv_excluded_vat)
    for r in rows:
        v = values[r.service_type]
        assert r.n == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = sum(1 for x in v if x <= got)
            assert got in v and abs(rank - q * len(v)) <= 0.01 * len(v) + 1


def test_heavy_hitters_exact_bounds(spark):
    got = {r.user_id: r.rows for r in report_jobs.heavy_hitter_users_approx(spark, data_dir(SCALE)).collect()}
    counts = dict(con().sql("SELECT user_id, count(*) FROM pnl_fact WHERE user_id IS NOT NULL GROUP BY 1").fetchall())
    total = sum(counts.values())
    for u, n in counts.items():
        if n >= 0.01 * total:
            assert u in got and abs(got[u] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert u not in got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_contact_roots_on_real_contacts(spark, scale):
    rows = [(r.id, r.main_id) for r in read_table(spark, data_dir(scale), "contact").collect()]
    got = {r.id: (r.root, r.depth, r.in_cycle) for r in report_jobs.contact_hierarchy_roots(spark, data_dir(scale)).collect()}
    assert got == walk(rows)
