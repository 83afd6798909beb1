WITH b AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, category, band_lo,
           CAST(coalesce(sum(totalAmount), 0) AS DECIMAL(28,4)) AS total_sales
    FROM sales_all WHERE date IS NOT NULL AND band_lo IS NOT NULL GROUP BY 1, 2, 3
), r AS (
    SELECT *, row_number() OVER (PARTITION BY month, category ORDER BY total_sales DESC, band_lo ASC) AS rk,
              sum(total_sales) OVER (PARTITION BY month, category) AS allsum
    FROM b
)
SELECT month, category, '[' || CAST(band_lo AS VARCHAR) || ', ' || CAST(band_lo + 50 AS VARCHAR) || ')' AS top_price_range,
       total_sales AS top_sales,
       CASE WHEN allsum <> 0 THEN CAST(total_sales AS DOUBLE) / CAST(allsum AS DOUBLE) END AS share
FROM r WHERE rk = 1
