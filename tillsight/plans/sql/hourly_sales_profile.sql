SELECT CAST(hour(date) AS INTEGER) AS hour, category,
       CASE WHEN hour(date) BETWEEN 9 AND 18 THEN 'DAY' WHEN hour(date) >= 19 OR hour(date) < 6 THEN 'NIGHT' ELSE 'OTHER' END AS day_night,
       count(*) AS lines, CAST(coalesce(sum(totalAmount), 0) AS DECIMAL(28,4)) AS total_sales,
       CAST(coalesce(sum(quantity), 0) AS DECIMAL(28,4)) AS units_sold
FROM sales_all WHERE date IS NOT NULL GROUP BY 1, 2, 3
