WITH b AS (
    SELECT category, CAST(floor(saleUnitPrice / 100) * 100 AS BIGINT) AS lo,
           CAST(coalesce(sum(totalAmount), 0) AS DECIMAL(28,4)) AS total_sales,
           CAST(coalesce(sum(quantity), 0) AS DECIMAL(28,4)) AS total_units
    FROM sales WHERE category IN ('Skincare', 'Cosmetics') AND saleUnitPrice >= 0 GROUP BY 1, 2
), l AS (
    SELECT *, '[' || CAST(lo AS VARCHAR) || ', ' || CAST(lo + 100 AS VARCHAR) || ')' AS price_band_100 FROM b
)
SELECT category, price_band_100, total_sales, total_units,
       first_value(price_band_100) OVER (PARTITION BY category ORDER BY total_sales DESC, lo ASC
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS dominant_band
FROM l
