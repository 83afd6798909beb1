WITH p AS (
    SELECT category, brand, name, CAST(coalesce(sum(totalAmount), 0) AS DECIMAL(28,4)) AS total_sales
    FROM sales_all GROUP BY category, brand, name
), c AS (
    SELECT *, sum(total_sales) OVER (PARTITION BY category ORDER BY total_sales DESC, brand ASC, name ASC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
              sum(total_sales) OVER (PARTITION BY category) AS tot
    FROM p
)
SELECT category, brand, name, total_sales,
       CASE WHEN tot > 0 THEN CAST(cum AS DOUBLE) / CAST(tot AS DOUBLE) END AS cum_share,
       CASE WHEN tot > 0 THEN CASE WHEN CAST(cum - total_sales AS DOUBLE) / CAST(tot AS DOUBLE) < 0.8 THEN 'A'
                                   WHEN CAST(cum - total_sales AS DOUBLE) / CAST(tot AS DOUBLE) < 0.95 THEN 'B'
                                   ELSE 'C' END END AS abc_class
FROM c
