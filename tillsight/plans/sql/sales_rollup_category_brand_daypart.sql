SELECT CASE GROUPING(category, brand, day_night) WHEN 0 THEN 'detail' WHEN 1 THEN 'brand' WHEN 3 THEN 'category' ELSE 'all' END AS level,
       category, brand, day_night, count(*) AS lines,
       CAST(coalesce(sum(totalAmount), 0) AS DECIMAL(28,4)) AS total_sales,
       CAST(coalesce(sum(quantity), 0) AS DECIMAL(28,4)) AS units_sold
FROM sales_all GROUP BY ROLLUP (category, brand, day_night)
