SELECT category, brand, name,
       '[' || CAST(CAST(floor(min(saleUnitPrice) / 50) * 50 AS BIGINT) AS VARCHAR) || ', '
           || CAST(CAST(ceil(max(saleUnitPrice) / 50) * 50 AS BIGINT) AS VARCHAR) || ')' AS price_range,
       CAST(coalesce(sum(totalAmount), 0) AS DECIMAL(28,4)) AS total_sales,
       CAST(coalesce(sum(quantity), 0) AS DECIMAL(28,4)) AS units_sold
FROM sales GROUP BY category, brand, name
