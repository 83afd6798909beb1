WITH w AS (
    SELECT category, CAST(date_trunc('week', sale_date) AS DATE) AS week_start,
           CAST(sum(total_sales) AS DECIMAL(28,4)) AS total_sales
    FROM daily_all GROUP BY 1, 2
)
SELECT a.category, a.week_start, a.total_sales, p.total_sales AS prev_sales,
       CASE WHEN p.total_sales <> 0 THEN CAST(a.total_sales - p.total_sales AS DOUBLE) / CAST(p.total_sales AS DOUBLE) END AS growth
FROM w a LEFT JOIN w p ON a.category = p.category AND p.week_start = a.week_start - INTERVAL 7 DAY
