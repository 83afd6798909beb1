WITH s AS (
    SELECT g.store_code, k.label AS category, k.amt_d, k.qty_d,
           CASE WHEN k.price_d >= 0 THEN CAST(floor(k.price_d / 50) * 50 AS BIGINT) END AS band_lo,
           hour(timezone(g.time_zone, timezone('UTC', k.d_utc))) AS h
    FROM labels k JOIN cashier_roster g ON k.billed_by = g.cashier_id
    WHERE k.brand IS NOT NULL AND k.category IS NOT NULL AND k.name IS NOT NULL
      AND k.price_d IS NOT NULL AND k.label IS NOT NULL
), dn AS (
    SELECT *, CASE WHEN h BETWEEN 9 AND 18 THEN 'DAY' WHEN h >= 19 OR h < 6 THEN 'NIGHT' END AS day_night FROM s
), b AS (
    SELECT store_code, category, band_lo,
           '[' || CAST(band_lo AS VARCHAR) || ', ' || CAST(band_lo + 50 AS VARCHAR) || ')' AS price_range,
           CAST(coalesce(sum(CASE WHEN day_night = 'DAY' THEN amt_d END), 0) AS DECIMAL(28,4)) AS total_sales_day,
           CAST(coalesce(sum(CASE WHEN day_night = 'NIGHT' THEN amt_d END), 0) AS DECIMAL(28,4)) AS total_sales_night,
           CAST(coalesce(sum(CASE WHEN day_night = 'DAY' THEN qty_d END), 0) AS DECIMAL(28,4)) AS units_sold_day,
           CAST(coalesce(sum(CASE WHEN day_night = 'NIGHT' THEN qty_d END), 0) AS DECIMAL(28,4)) AS units_sold_night
    FROM dn WHERE band_lo IS NOT NULL AND day_night IS NOT NULL GROUP BY store_code, category, band_lo
)
SELECT store_code, category, price_range, total_sales_day, total_sales_night, units_sold_day, units_sold_night,
       CAST(total_sales_day + total_sales_night AS DECIMAL(29,4)) AS total_sales_combined,
       first_value(price_range) OVER (PARTITION BY store_code, category ORDER BY total_sales_day + total_sales_night DESC,
                                      band_lo ASC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS top_price_range
FROM b
