-- Monthly ledger totals per service type (DuckDB).
SELECT strftime(complete_date, '%Y-%m') AS month, service_type, count(*) AS lines,
  sum(gsv) AS gsv, sum(gsv_excluded_vat) AS gsv_excluded_vat, sum(aha_revenue) AS aha_revenue,
  sum(driver_fee) AS driver_fee, sum(vat_real) AS vat_real,
  sum(coalesce(promo_discount_value, 0) + coalesce(promo_bd_discount, 0) + coalesce(promo_subscription_discount, 0)
      + coalesce(promo_mkt_discount, 0) + coalesce(promo_internal_discount, 0) + coalesce(promo_discount_order, 0)) AS promotions
FROM oc_revenue WHERE complete_date IS NOT NULL GROUP BY ALL
