"""The mart's rule branches on hand-built rows, one per quirk of the rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pnlcast import schemas
from pnlcast.config import ReportPeriod
from pnlcast.operators import mart

D = dt.date
PERIOD = ReportPeriod(start=D(2024, 1, 1), as_of=D(2024, 2, 2))

CONTACT = [("u1", "m1"), ("u2", None), ("u3", ""), ("u4", "m4")]
BD = [("m1", "BigCo")]
KEY_ACCOUNT = [
    ("t1", "alpha", D(2024, 1, 1), D(2024, 1, 10)),
    ("t1", "alpha", D(2024, 1, 20), D(2024, 1, 31)),
    ("t1", "beta", D(2024, 1, 1), D(2024, 1, 31)),
    ("t2", "beta", D(2024, 1, 1), D(2024, 1, 31)),
    ("t1", "haravan", D(2024, 1, 1), D(2024, 1, 31)),
    ("t1", "gamma", D(2024, 1, 1), None),
    (None, "delta", D(2024, 1, 1), D(2024, 1, 31)),
    ("t1", None, D(2024, 1, 1), D(2024, 1, 31)),
]
# (n, day, province, service_id, partner, stop_partner, user) and the expected
# (service_type, customer_type, partner, project) with the number of copies.
FACTS = [
    (1, D(2024, 1, 1), "SGN", "X-BIKE", "x", "alpha", "u9", ("bike", "ka_bd_ops", "alpha", "core"), 1),
    (2, D(2024, 1, 15), "SGN", "X-BIKE", "x", "alpha", "u9", ("bike", "ka_bd_ops", "alpha", "core"), 1),
    (3, D(2024, 1, 31), "HAN", "X-VAN", "x", "alpha", "u9", ("truck", "ka_bd_ops", "alpha", "truck"), 1),
    (4, D(2024, 2, 1), "HAN", "X-BIKE", "x", "alpha", "u9", ("bike", "sme", "alpha", "core"), 1),
    (5, D(2024, 1, 5), "SGN", "X-BIKE", "alpha", "NULL", "u9", ("bike", "sme", "alpha", "core"), 1),
    (6, D(2024, 1, 5), "SGN", "X-BIKE", "x", "beta", "u9", ("bike", "ka_bd_ops", "beta", "core"), 2),
    (7, D(2024, 1, 5), "DAD", "X-BIKE", "ghn", "NULL", "u1", ("bike", "ghn", "GHN", "expansion"), 1),
    (8, D(2024, 1, 5), "SGN", "X-BIKE", "ghn_lastmile", "NULL", "u9", ("bike", "ghn", "ghn_lastmile", "core"), 1),
    (9, D(2024, 1, 5), "SGN", "X-BIKE", "ghnlastmile", "NULL", "u9", ("bike", "sme", "GHN", "core"), 1),
    (10, D(2024, 1, 5), "SGN", "X-TRUCK", "ka_warehouse", "NULL", "u2", ("warehouse", "sme", "u2", "truck"), 1),
    (11, D(2024, 1, 5), "SGN", "X-BULKY-TRUCK", "house", "NULL", "u3", ("bulky", "sme", "", "truck"), 1),
    (12, D(2024, 1, 5), "SGN", "X-BIKE", "house", "NULL", "u1", ("bike", "ka_bd_ops", "BigCo", "core"), 1),
    (13, D(2024, 1, 5), "han", "X-BIKE", "house", "NULL", "u4", ("bike", "sme", "m4", "expansion"), 1),
    (14, D(2024, 1, 5), None, None, "house", "NULL", "u9", ("bike", "sme", None, "core"), 1),
    (15, D(2024, 1, 5), "SGN", "X-BIKE", "beta", None, "u9", ("bike", "sme", None, "core"), 1),
    (16, D(2024, 1, 5), "DAD", "X-TRICYCLE", "x", "haravan", "u9", ("truck", "sme", "haravan", "truck"), 1),
    (17, D(2024, 1, 5), "SGN", "x-truck", "x", "gamma", "u9", ("bike", "sme", "gamma", "core"), 1),
    (18, D(2024, 1, 5), "SGN", "X-BIKE", "x", "delta", "u9", ("bike", "sme", "delta", "core"), 1),
    (19, D(2024, 2, 2), "SGN", "X-BIKE", "x", "alpha", "u9", None, 0),
    (20, D(2023, 12, 31), "SGN", "X-BIKE", "x", "alpha", "u9", None, 0),
    (21, D(2024, 1, 1), "SGN", "X-BIKE", "x", "alpha", "u9", ("bike", "ka_bd_ops", "alpha", "core"), 1),
]


@pytest.fixture
def tables(spark):
    facts = spark.createDataFrame(
        [
            (n, d, prov, sid, p, sp, u, 100.0 * n, 1.0, 20.0 * n, dt.datetime(2024, 2, 2))
            for n, d, prov, sid, p, sp, u, _, _ in FACTS
        ],
        schemas.PNL_FACT,
    )
    return (
        facts,
        spark.createDataFrame(KEY_ACCOUNT, schemas.KEY_ACCOUNT),
        spark.createDataFrame(CONTACT, schemas.CONTACT),
        spark.createDataFrame(BD, schemas.BD_ACCOUNT),
    )


def test_labels_and_fanout(tables):
    enriched = mart.fact_enriched(*tables, period=PERIOD).collect()
    got = {}
    for r in enriched:
        got.setdefault(r.order_id, []).append((r.service_type, r.customer_type, r.partner, r.project))
    for n, *_, expected, copies in FACTS:
        if copies == 0:
            assert n not in got, n
        else:
            assert got[n] == [expected] * copies, n


def test_mart_totals(tables):
    rows = mart.pnl_mart(*tables, period=PERIOD).collect()
    assert len(rows) == 18
    assert sum(r.gsv_excluded_vat for r in rows) == 19800
    assert sum(r.stoppoint for r in rows) == 20
    assert sum(r.aha_revenue for r in rows) == 3960
    # Row 21 sums with row 1 into one group; 'han' stays apart from 'HAN'.
    first = [r for r in rows if r.complete_date == D(2024, 1, 1)]
    assert len(first) == 1 and first[0].gsv_excluded_vat == 2200


def test_incremental_loads_equal_one_full_load(tables):
    full = mart.pnl_mart(*tables, period=PERIOD)
    first = mart.pnl_mart(*tables, period=ReportPeriod(start=D(2024, 1, 1), as_of=D(2024, 1, 10)))
    nxt = mart.next_load_date(first, D(2023, 1, 1)).first()[0]
    second = mart.pnl_mart(*tables, period=ReportPeriod(start=nxt, as_of=D(2024, 2, 2)))
    assert sorted(map(tuple, full.collect()), key=repr) == sorted(
        map(tuple, first.unionByName(second).collect()), key=repr
    )


def test_next_load_date(tables, spark):
    m = mart.pnl_mart(*tables, period=PERIOD)
    assert mart.next_load_date(m, D(2023, 1, 1)).first()[0] == D(2024, 2, 2)
    empty = spark.createDataFrame([], schemas.MART)
    assert mart.next_load_date(empty, D(2023, 1, 1)).collect()[0][0] == D(2023, 1, 1)


def test_all_grains_keep_totals(tables):
    day = mart.pnl_mart(*tables, period=PERIOD)
    grains = mart.mart_all_grains(day)
    totals = {r.grain: r.g for r in grains.groupBy("grain").agg(F.sum("gsv_excluded_vat").alias("g")).collect()}
    assert totals == {g: 19800 for g in ("year", "quarter", "month", "week", "day")}


def test_date_filter_reaches_scan(spark, tables, scratch):
    facts, ka, c, bd = tables
    facts.write.parquet(f"{scratch}/facts")
    plan = mart.pnl_mart(spark.read.parquet(f"{scratch}/facts"), ka, c, bd, period=PERIOD)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(complete_date), GreaterThanOrEqual(complete_date" in plan
    assert "BroadcastNestedLoopJoin" not in plan
