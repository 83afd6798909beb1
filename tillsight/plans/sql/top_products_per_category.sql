WITH b AS (
    SELECT category, brand, name, CAST(coalesce(sum(totalAmount), 0) AS DECIMAL(28,4)) AS total_sales,
           CAST(coalesce(sum(quantity), 0) AS DECIMAL(28,4)) AS units_sold
    FROM sales_all GROUP BY category, brand, name
)
SELECT * FROM (
    SELECT category, brand, name, total_sales, units_sold,
           CAST(row_number() OVER (PARTITION BY category ORDER BY total_sales DESC, brand ASC, name ASC) AS INTEGER) AS position
    FROM b
) WHERE position <= 10
