"""Business rules and run parameters.

Every literal that decides a number in the mart lives here, so a deployment can
change a partner list or the reporting window without touching job code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from zoneinfo import ZoneInfo


@dataclass(frozen=True)
class MartRules:
    """Literals of the P&L mart classification.

    The two spellings of the last-mile partner are deliberate: the customer
    type rule uses ``ghn_lastmile`` while the exclusion and partner rules use
    ``ghnlastmile``. Keeping three separate lists preserves that behaviour.
    """

    # Key-account partners left out of the contract envelope.
    envelope_excluded_partners: tuple[str, ...] = ("ghn", "ghnlastmile", "haravan")
    # Ordering channels that make a fact a ``ghn`` customer.
    ghn_customer_partners: tuple[str, ...] = ("ghn", "ghn_lastmile")
    # Ordering channels attributed to the ``GHN`` partner label.
    ghn_label_partners: tuple[str, ...] = ("ghn", "ghnlastmile")
    ghn_label: str = "GHN"
    # Ordering channel of the warehouse service.
    warehouse_partner: str = "ka_warehouse"
    # In-house channels whose facts are attributed to the customer's master account.
    in_house_partners: tuple[str, ...] = ("ka_warehouse", "house")
    # Text value of ``stop_partner`` meaning "no stop partner" (not SQL NULL).
    no_stop_partner: str = "NULL"
    # Unanchored, case-sensitive service_id patterns.
    bulky_pattern: str = "BULKY"
    truck_pattern: str = "VAN|TRUCK|TRICYCLE"
    # Raw province codes of the core business; all others are expansion.
    core_provinces: tuple[str, ...] = ("HAN", "SGN")


@dataclass(frozen=True)
class ReportPeriod:
    """Window and clock of a run.

    ``start`` and ``as_of`` bound the facts: ``start <= complete_date < as_of``,
    so the run day itself is left out. ``load_time`` stamps every row written by
    the run. By default a run covers everything up to yesterday, as of now.
    """

    start: dt.date = dt.date(2023, 1, 1)
    as_of: dt.date = field(default_factory=lambda: dt.datetime.now(ZoneInfo(BUSINESS_TZ)).date())
    load_time: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))

    @property
    def end(self) -> dt.date:
        """Last day included: the day before ``as_of``."""
        return self.as_of - dt.timedelta(days=1)


# Day an empty stored mart starts loading from.
FIRST_LOAD_DATE = dt.date(2023, 1, 1)
# Time zone of the business day.
BUSINESS_TZ = "Asia/Ho_Chi_Minh"

#: Period of the jobs over a fixed snapshot of the sources, which ends with 2025.
SNAPSHOT_PERIOD = ReportPeriod(as_of=dt.date(2026, 1, 1), load_time=dt.datetime(2026, 1, 1, 2, tzinfo=dt.timezone.utc))
# Default report start of the monthly roll-up.
REPORT_START = dt.date(2022, 1, 1)


@dataclass(frozen=True)
class Seasonality:
    """Fourier terms of one period; harmonic ``n`` has prior scale ``prior_scale / n**decay``."""

    name: str
    period: float
    order: int
    prior_scale: float
    decay: float = 0.0

    def harmonic_scale(self, n: int) -> float:
        return self.prior_scale / n**self.decay


@dataclass(frozen=True)
class ForecastSpec:
    """Additive model settings.

    The ``declared`` preset carries the seasonalities as the application
    configures them: period 365 and 7, Fourier order 100, prior scale 50.
    The ``standard`` preset, which forecasts use by default, has 10 yearly and 3
    weekly harmonics whose prior scale falls with the harmonic's number, so that
    sparse series get smooth seasons. Prior scales are shares of the series'
    largest absolute value.
    """

    seasonalities: tuple[Seasonality, ...] = (
        Seasonality("yearly", 365.0, 100, 50.0),
        Seasonality("weekly", 7.0, 100, 50.0),
    )
    holiday_prior_scale: float = 10.0
    changepoint_prior_scale: float = 0.05
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    interval_width: float = 0.8
    horizon_days: int = 365
    country: str = "VN"
    # Prior scale of the slope and offset, and of the noise level.
    trend_prior_scale: float = 5.0
    sigma_prior_scale: float = 0.5
    max_iter: int = 200
    tol: float = 1e-7
    extra: dict = field(default_factory=dict)


DECLARED = ForecastSpec()
STANDARD = ForecastSpec(
    seasonalities=(
        Seasonality("yearly", 365.25, 10, 0.3, decay=1.0),
        Seasonality("weekly", 7.0, 3, 0.3, decay=1.0),
    ),
    holiday_prior_scale=1.0,
)
PRESETS = {"declared": DECLARED, "standard": STANDARD}
