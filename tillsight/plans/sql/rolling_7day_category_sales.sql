WITH span AS (
    SELECT category, min(sale_date) AS d0, max(sale_date) AS d1 FROM daily_all GROUP BY category
), cal AS (
    SELECT category, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM span
), filled AS (
    SELECT c.category, c.sale_date, CAST(coalesce(d.total_sales, 0) AS DECIMAL(28,4)) AS total_sales
    FROM cal c LEFT JOIN daily_all d ON c.category = d.category AND c.sale_date = d.sale_date
)
SELECT category, sale_date, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY category ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(28,4)) AS sales_7d
FROM filled
