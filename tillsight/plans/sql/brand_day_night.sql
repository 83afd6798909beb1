WITH b AS (
    SELECT category, brand, band_lo, any_value(price_range) AS price_range,
           CAST(coalesce(sum(CASE WHEN day_night = 'DAY' THEN totalAmount END), 0) AS DECIMAL(28,4)) AS total_sales_day,
           CAST(coalesce(sum(CASE WHEN day_night = 'NIGHT' THEN totalAmount END), 0) AS DECIMAL(28,4)) AS total_sales_night,
           CAST(coalesce(sum(CASE WHEN day_night = 'DAY' THEN quantity END), 0) AS DECIMAL(28,4)) AS units_sold_day,
           CAST(coalesce(sum(CASE WHEN day_night = 'NIGHT' THEN quantity END), 0) AS DECIMAL(28,4)) AS units_sold_night
    FROM sales WHERE band_lo IS NOT NULL AND day_night IN ('DAY', 'NIGHT') GROUP BY category, brand, band_lo
)
SELECT category, brand, price_range, total_sales_day, total_sales_night, units_sold_day, units_sold_night,
       CAST(total_sales_day + total_sales_night AS DECIMAL(29,4)) AS total_sales_combined,
       first_value(price_range) OVER (PARTITION BY category, brand ORDER BY total_sales_day + total_sales_night DESC, band_lo ASC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS top_price_range
FROM b
