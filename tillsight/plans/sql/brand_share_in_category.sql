WITH b AS (
    SELECT category, brand, CAST(coalesce(sum(totalAmount), 0) AS DECIMAL(28,4)) AS total_sales
    FROM sales_all GROUP BY category, brand
)
SELECT category, brand, total_sales,
       CASE WHEN sum(total_sales) OVER (PARTITION BY category) <> 0
            THEN CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER (PARTITION BY category) AS DOUBLE) END AS share,
       CAST(row_number() OVER (PARTITION BY category ORDER BY total_sales DESC, brand ASC) AS INTEGER) AS position
FROM b
