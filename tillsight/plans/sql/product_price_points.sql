SELECT category, brand, name, saleUnitPrice, count(*) AS lines, min(date) AS first_sold, max(date) AS last_sold
FROM sales_all WHERE date IS NOT NULL GROUP BY category, brand, name, saleUnitPrice
