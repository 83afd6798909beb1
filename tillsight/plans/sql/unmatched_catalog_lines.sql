WITH known AS (
    SELECT DISTINCT ltrim(CASE WHEN suffix(s, '.0') THEN left(s, length(s) - 2) ELSE s END, '0') AS sku
    FROM (SELECT regexp_replace(coalesce(sku, ''), '^{WS}+|{WS}+$', '', 'g') AS s FROM catalog_entries)
)
SELECT sku, count(*) AS lines, CAST(coalesce(sum(totalAmount), 0) AS DECIMAL(28,4)) AS total_sales, min(date) AS first_sold
FROM sales_all WHERE sku NOT IN (SELECT sku FROM known) GROUP BY sku
