WITH items AS (
    SELECT DISTINCT number, brand, name FROM sales_all WHERE number IS NOT NULL
)
SELECT a.brand AS brand_a, a.name AS name_a, b.brand AS brand_b, b.name AS name_b, count(*) AS bills
FROM items a JOIN items b ON a.number = b.number AND (a.brand < b.brand OR (a.brand = b.brand AND a.name < b.name))
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5
