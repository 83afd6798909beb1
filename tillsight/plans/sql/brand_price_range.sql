WITH b AS (
    SELECT category, brand, band_lo, any_value(price_range) AS price_range,
           CAST(coalesce(sum(totalAmount), 0) AS DECIMAL(28,4)) AS total_sales,
           CAST(coalesce(sum(quantity), 0) AS DECIMAL(28,4)) AS units_sold
    FROM sales WHERE band_lo IS NOT NULL GROUP BY category, brand, band_lo
)
SELECT category, brand, price_range, total_sales, units_sold,
       first_value(price_range) OVER (PARTITION BY category, brand ORDER BY total_sales DESC, band_lo ASC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS top_price_range
FROM b
