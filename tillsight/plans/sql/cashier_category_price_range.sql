WITH b AS (
    SELECT billed_by, category, band_lo, any_value(price_range) AS price_range,
           CAST(coalesce(sum(totalAmount), 0) AS DECIMAL(28,4)) AS total_sales,
           CAST(coalesce(sum(quantity), 0) AS DECIMAL(28,4)) AS units_sold
    FROM sales_all WHERE band_lo IS NOT NULL GROUP BY billed_by, category, band_lo
)
SELECT billed_by, category, price_range, total_sales, units_sold,
       first_value(price_range) OVER (PARTITION BY billed_by, category ORDER BY total_sales DESC, band_lo ASC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS top_price_range
FROM b
