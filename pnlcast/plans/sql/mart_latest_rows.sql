-- Five latest mart rows per service type and project (DuckDB).
SELECT * FROM (
  SELECT service_type, project,
    CAST(row_number() OVER (PARTITION BY service_type, project
      ORDER BY complete_date DESC, province ASC NULLS FIRST, customer_type ASC NULLS FIRST,
               partner ASC NULLS FIRST) AS INTEGER) AS rank,
    complete_date, province, customer_type, partner, gsv_excluded_vat, stoppoint, aha_revenue
  FROM ({pnl_mart}) m
) r WHERE rank <= 5
