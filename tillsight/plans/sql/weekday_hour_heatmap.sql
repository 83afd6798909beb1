WITH b AS (
    SELECT number, min(date) AS t, CAST(coalesce(sum(totalAmount), 0) AS DECIMAL(28,4)) AS total
    FROM sales_all WHERE number IS NOT NULL GROUP BY number
)
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, count(*) AS bills,
       CAST(sum(total) AS DECIMAL(28,4)) AS total_sales
FROM b WHERE t IS NOT NULL GROUP BY 1, 2
