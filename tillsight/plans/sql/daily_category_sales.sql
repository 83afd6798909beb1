SELECT CAST(date AS DATE) AS sale_date, category, count(*) AS lines, count(DISTINCT number) AS bills,
       CAST(coalesce(sum(totalAmount), 0) AS DECIMAL(28,4)) AS total_sales,
       CAST(coalesce(sum(quantity), 0) AS DECIMAL(28,4)) AS units_sold
FROM sales_all WHERE date IS NOT NULL GROUP BY 1, 2
