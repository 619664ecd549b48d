"""Declared schemas of the source tables, stored tables and forecast frames."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
}


def _ddl(text: str) -> T.StructType:
    """Schema from ``name TYPE, ...`` with flat, nullable columns."""
    fields = []
    for part in text.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


PNL_FACT = _ddl(
    "order_id BIGINT, complete_date DATE, province STRING, service_id STRING, partner STRING, "
    "stop_partner STRING, user_id STRING, gsv_excluded_vat DOUBLE, stoppoint DOUBLE, "
    "aha_revenue DOUBLE, loaded_at TIMESTAMP"
)
KEY_ACCOUNT = _ddl("team STRING, partner STRING, start_time DATE, end_time DATE")
CONTACT = _ddl("id STRING, main_id STRING")
BD_ACCOUNT = _ddl("main_id STRING, name STRING")
HOLIDAY_CALENDAR = _ddl("country STRING, ds DATE, holiday STRING")

# The stored mart as found on disk: the day is text in mixed formats.
MART_SNAPSHOT = _ddl(
    "complete_date STRING, province STRING, service_type STRING, customer_type STRING, "
    "partner STRING, project STRING, gsv_excluded_vat DOUBLE, stoppoint DOUBLE, "
    "aha_revenue DOUBLE, created_at TIMESTAMP"
)

MART_KEYS = ["complete_date", "province", "service_type", "customer_type", "partner", "project"]
MEASURES = ["gsv_excluded_vat", "stoppoint", "aha_revenue"]

# The stored mart with a typed day.
MART = _ddl(
    "complete_date DATE, province STRING, service_type STRING, customer_type STRING, "
    "partner STRING, project STRING, gsv_excluded_vat DOUBLE, stoppoint DOUBLE, "
    "aha_revenue DOUBLE, created_at TIMESTAMP"
)

LEDGER_FEES = [
    "driver_fee", "com_request_fee", "no_com_request_fee", "transit_fee", "sms_fee", "bulky_fee",
    "promo_discount_value", "promo_bd_discount", "promo_subscription_discount", "promo_mkt_discount",
    "promo_internal_discount", "promo_discount_order", "diff_2pricing", "other_earnings", "diff",
    "other_earnings_1", "balance_pay", "total_pay", "online_pay", "hdbh", "driver_income",
    "vat_real", "contract_discount",
]
OC_REVENUE = _ddl(
    "complete_date DATE, team STRING, sub_team STRING, partner STRING, province STRING, "
    "postpaid BIGINT, invoice_type STRING, project STRING, service STRING, service_id STRING, "
    "service_type STRING, stoppoint BIGINT, gsv DOUBLE, gsv_excluded_vat DOUBLE, aha_revenue DOUBLE, "
    + ", ".join(f"{c} DOUBLE" for c in LEDGER_FEES)
    + ", created_at TIMESTAMP"
)

DATABASE_OPERATION = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("action", T.StringType(), True),
        T.StructField("action_status", T.StringType(), True),
        T.StructField("date_perform", T.DateType(), True),
    ]
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "pnl_fact": PNL_FACT,
    "key_account": KEY_ACCOUNT,
    "contact": CONTACT,
    "bd_account": BD_ACCOUNT,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "mart_snapshot": MART_SNAPSHOT,
    "oc_revenue": OC_REVENUE,
    "database_operation": DATABASE_OPERATION,
}

DAILY_FORECAST = _ddl(
    "date DATE, forecast_value DOUBLE, forecast_lower DOUBLE, forecast_upper DOUBLE, "
    "trend DOUBLE, y DOUBLE"
)
