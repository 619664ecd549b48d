"""Forecasts of period totals, and merging changed contracts, on small made-up rows."""

import datetime as dt
import math

from pnlcast.config import ReportPeriod
from pnlcast.operators.contract_changes import affected_days, changed_envelopes, contract_change_merge
from pnlcast.operators.mart import MART_GROUP, pnl_mart
from pnlcast.operators.maintenance import stamp
from pnlcast.operators.period_totals import period_totals
from pnlcast.schemas import BD_ACCOUNT, CONTACT, HOLIDAY_CALENDAR, KEY_ACCOUNT, MART, PNL_FACT
from pnlcast.sources.store import OperationLog, StoredTable

DAY = dt.date(2024, 5, 1)
PERIOD = ReportPeriod(as_of=dt.date(2025, 1, 1), load_time=dt.datetime(2025, 1, 1, 2, tzinfo=dt.timezone.utc))


def test_totals_add_up_and_short_series_have_none(spark):
    start = dt.date(2023, 1, 1)
    rows = [(start + dt.timedelta(days=i), "bike", 100.0 + 10 * math.sin(i), 5.0, None) for i in range(900)]
    rows += [(dt.date(2024, 12, 31), "truck", 7.0, 1.0, 1.0), (dt.date(2025, 2, 3), "truck", 9.0, 1.0, 1.0), (None, "truck", 1.0, 1.0, 1.0)]
    day_mart = spark.createDataFrame(rows, "complete_date date, service_type string, gsv_excluded_vat double, stoppoint double, aha_revenue double")
    made = (dt.date(2025, 1, 1), dt.date(2026, 1, 1))
    got = period_totals(day_mart, spark.createDataFrame([], HOLIDAY_CALENDAR), made).collect()
    assert len(got) == 2 * 3 * 2 * 17
    at = {(r.made_on, r.measure, r.service_type, r.period, r.start): r for r in got}
    year = at[made[0], "gsv_excluded_vat", "bike", "year", made[0]]
    for period in ("month", "quarter"):
        parts = [r.forecast_value for key, r in at.items() if key[:4] == (made[0], "gsv_excluded_vat", "bike", period)]
        assert math.isclose(sum(parts), year.forecast_value)
    assert math.isclose(year.forecast_value, 36500, rel_tol=0.05)
    assert year.forecast_lower <= year.forecast_value <= year.forecast_upper
    truck = at[made[0], "gsv_excluded_vat", "truck", "month", dt.date(2025, 2, 1)]
    assert (truck.forecast_value, truck.forecast_lower, truck.forecast_upper, truck.actual) == (None, None, None, 9.0)
    assert at[made[0], "stoppoint", "truck", "month", dt.date(2025, 3, 1)].actual == 0
    assert at[made[1], "stoppoint", "truck", "year", made[1]].actual is None


def test_only_groups_of_changed_contracts_are_replaced(spark, scratch):
    def fact(order, day, stop_partner, gsv):
        return (order, day, "HAN", "HAN-BIKE", "house", stop_partner, None, gsv, None, 1.0, PERIOD.load_time)

    facts = spark.createDataFrame([fact(1, DAY, "a", 5.0), fact(2, DAY, "b", 6.0), fact(3, None, "a", 7.0), fact(4, dt.date(2024, 7, 1), "a", 8.0)], PNL_FACT)
    span = (dt.date(2024, 4, 1), dt.date(2024, 6, 1))
    earlier = spark.createDataFrame([("north", "b", *span)], KEY_ACCOUNT)
    current = spark.createDataFrame([("north", "b", *span), ("north", "b", *span), (None, "a", *span), ("south", "a", *span)], KEY_ACCOUNT)
    rest = spark.createDataFrame([], CONTACT), spark.createDataFrame([], BD_ACCOUNT)
    store, log = StoredTable(spark, f"{scratch}/mart", MART), OperationLog(spark, f"{scratch}/log")
    store.replace_all(stamp(pnl_mart(facts, earlier, *rest, period=PERIOD), PERIOD.load_time), "all")

    def merge():
        return sorted((r.customer_type, r.partner, r.change, r.old_gsv, r.new_gsv, r.new_stops) for r in contract_change_merge(spark, store, log, (facts, current, *rest), earlier, PERIOD).collect())

    # a contract without a team adds a match but no key-account customer
    assert merge() == [("ka_bd_ops", "a", "added", None, 5.0, None)]
    assert merge() == []
    assert [r.action_status for r in log.read().collect()] == ["success", "success"]
    columns = [*MART_GROUP, "gsv_excluded_vat", "stoppoint", "aha_revenue"]
    built = pnl_mart(facts, current, *rest, period=PERIOD)
    assert sorted(map(str, store.read().select(*columns).collect())) == sorted(map(str, built.select(*columns).collect()))


def test_a_renewed_contract_affects_only_the_days_it_adds(spark):
    days = [DAY, dt.date(2024, 8, 1), dt.date(2024, 10, 1), None]
    facts = spark.createDataFrame([(i, day, "HAN", "HAN-BIKE", "house", partner, None, 1.0, 1.0, 1.0, PERIOD.load_time) for i, day in enumerate(days) for partner in ("a", "b", None, "NULL")], PNL_FACT)
    start, end, later = dt.date(2024, 4, 1), dt.date(2024, 6, 1), dt.date(2024, 9, 1)

    def affected(before, after):
        tables = [spark.createDataFrame(rows, KEY_ACCOUNT) for rows in (before, after)]
        return sorted(r.complete_date for r in affected_days(facts, changed_envelopes(*tables)).collect())

    first, renewal = ("north", "a", start, end), ("north", "a", end, later)
    assert affected([first], [first, renewal, renewal]) == [days[1]]
    assert affected([first, renewal], [first]) == [days[1]]
    assert affected([(None, *first[1:])], [(None, *first[1:]), (None, *renewal[1:])]) == [days[1]]
    # a second team's match, a moved contract and one without dates
    assert affected([first], [first, ("south", "a", start, later)]) == days[:2]
    assert affected([first], [("north", "b", start, end)]) == days[:1]
    assert affected([first], [first, ("south", "a", None, None), ("north", None, start, later)]) == []
