"""A plan that adds up: forecasts of the whole, its parts and their parts, made to agree day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pnlcast.config import STANDARD, ForecastSpec
from pnlcast.functions.dates import lit_date
from pnlcast.operators import forecast as fc
from pnlcast.session import materialize

#: Days of history from which on a series has a model of its own; shorter ones go on at their mean.
#: A mean is taken over LEAST_SPAN days at least.
MODEL_HISTORY, LEAST_SPAN = 182, 28
KEYS = ["level", "province", "service_type"]


def level_series(day_mart: DataFrame, measure: str, last: dt.date) -> DataFrame:
    """Daily series (level, province, service_type, ds, y) of the total, each service and each slice.

    Days without orders count as 0, from a series' first day to ``last``.
    """
    level = F.when(F.grouping("service_type") == 1, "total").when(F.grouping("province") == 1, "service").otherwise("slice")
    day = F.col("complete_date")
    sums = day_mart.filter(day.isNotNull() & (day <= lit_date(last))).groupingSets(
        [["complete_date"], ["complete_date", "service_type"], ["complete_date", "service_type", "province"]], "complete_date", "service_type", "province"
    ).agg(level.alias("level"), F.coalesce(F.sum(measure), F.lit(0.0)).alias("y"))
    days = F.sequence(F.min("complete_date"), lit_date(last))
    known = F.map_from_entries(F.collect_list(F.struct("complete_date", "y")))  # one entry per day
    series = sums.groupBy(*KEYS).agg(known.alias("known"), days.alias("days"))
    return series.select(*KEYS, "known", F.explode("days").alias("ds")).select(*KEYS, "ds", F.coalesce(F.try_element_at("known", F.col("ds")), F.lit(0.0)).alias("y"))


def reconciled(base: DataFrame) -> DataFrame:
    """Make daily values of all levels agree: slices sum to their service, services to the total.

    ``base`` has KEYS, date, value (at least 0), lower and upper. Each level knows
    something that the others don't, so a service's own value and the sum of its slices are
    averaged, each weighing as much as its band is narrow, and so are the total's
    and the sum of the services. The result is then shared out downwards in
    proportion. Bands keep their widths around the new values. A day holds one row
    per slice, service and total, so its windows are small.
    """
    service, day = Window.partitionBy("date", "service_type"), Window.partitionBy("date")
    spread = F.greatest(F.pow(F.col("upper") - F.col("lower"), 2), F.lit(1e-6))

    def of(level: str, what) -> F.Column:
        return F.when(F.col("level") == level, what)

    def average(one, one_spread, other, other_spread) -> F.Column:
        return (one * other_spread + other * one_spread) / (one_spread + other_spread)

    rows = base.withColumn("spread", spread)
    for name in ("value", "spread"):
        rows = rows.withColumn(f"slices_{name}", F.sum(of("slice", F.col(name))).over(service)).withColumn(f"own_{name}", F.max(of("service", F.col(name))).over(service))
    rows = rows.withColumn("n_slices", F.count(of("slice", F.lit(1))).over(service))
    rows = rows.withColumn("agreed", average(F.col("own_value"), F.col("own_spread"), F.col("slices_value"), F.col("slices_spread")))
    agreed_spread = F.col("own_spread") * F.col("slices_spread") / (F.col("own_spread") + F.col("slices_spread"))
    rows = rows.withColumn("services_value", F.sum(of("service", F.col("agreed"))).over(day)).withColumn("services_spread", F.sum(of("service", agreed_spread)).over(day))
    rows = rows.withColumn("total", average(F.max(of("total", F.col("value"))).over(day), F.max(of("total", F.col("spread"))).over(day), F.col("services_value"), F.col("services_spread")))
    rows = rows.withColumn("n_services", F.count(of("service", F.lit(1))).over(day))

    def share(part, whole, parts) -> F.Column:
        return F.when(whole > 0, part / whole).otherwise(1 / parts)

    in_total = F.col("total") * share(F.col("agreed"), F.col("services_value"), F.col("n_services"))
    new = F.when(F.col("level") == "total", F.col("total")).when(F.col("level") == "service", in_total)
    new = new.otherwise(in_total * share(F.col("value"), F.col("slices_value"), F.col("n_slices")))
    rows = rows.withColumn("forecast_value", new)
    lower = F.greatest(F.lit(0.0), F.col("forecast_value") - (F.col("value") - F.col("lower")))
    return rows.select(*KEYS, "date", "forecast_value", lower.alias("forecast_lower"), (F.col("forecast_value") + F.col("upper") - F.col("value")).alias("forecast_upper"))


def yearly_plan(day_mart: DataFrame, calendar: DataFrame, measure: str, year: int, spec: ForecastSpec = STANDARD) -> DataFrame:
    """Plan every day of ``year`` for the total, each service type and each of its provinces.

    Columns: level ('total', 'service' or 'slice'), province, service_type, date,
    forecast_value, forecast_lower and forecast_upper. History ends with the year
    before. Series with little history go on at their mean, with a band from 0 to
    their largest day, so no value is NULL. See :func:`reconciled` for how the
    levels are made to agree.
    """
    last = dt.date(year - 1, 12, 31)
    series = materialize(level_series(day_mart, measure, last))
    span = F.greatest(F.datediff(lit_date(last), F.min("ds")) + 1, F.lit(LEAST_SPAN))
    stats = series.groupBy(*KEYS).agg(F.count("ds").alias("n"), (F.sum("y") / span).alias("mean"), F.max("y").alias("most"))
    ahead = stats.select(*KEYS, "n", "mean", "most", F.explode(F.sequence(lit_date(dt.date(year, 1, 1)), lit_date(dt.date(year, 12, 31)))).alias("ds"))
    long = series.withColumn("n", F.count("ds").over(Window.partitionBy(*KEYS))).filter(F.col("n") >= MODEL_HISTORY).drop("n")
    models = fc.fit_models(long, KEYS, calendar, spec)
    scored = fc.score(models, ahead, KEYS, calendar, spec)

    value = F.greatest(F.coalesce("forecast_value", "mean"), F.lit(0.0))
    lower, upper = F.coalesce("forecast_lower", F.lit(0.0)), F.coalesce("forecast_upper", F.greatest("most", "mean"))
    base = scored.select(*KEYS, F.col("ds").alias("date"), value.alias("value"), F.least(value, F.greatest(lower, F.lit(0.0))).alias("lower"), F.greatest(value, upper).alias("upper"))
    return reconciled(materialize(base))
