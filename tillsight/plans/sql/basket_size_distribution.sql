WITH cur AS (
    SELECT * FROM raw_lines WHERE number IS NOT NULL
    -- Of versions exported at the same moment, the greatest by content is kept.
    QUALIFY row_number() OVER (PARTITION BY number, line_no ORDER BY exported_at DESC, date DESC NULLS LAST, billed_by DESC NULLS LAST, category DESC NULLS LAST, brand DESC NULLS LAST, name DESC NULLS LAST, saleUnitPrice DESC NULLS LAST, quantity DESC NULLS LAST, totalAmount DESC NULLS LAST, sku DESC NULLS LAST, code DESC NULLS LAST, customerName DESC NULLS LAST, customerMobile DESC NULLS LAST) = 1
), b AS (
    SELECT number, count(*) AS basket_size,
           sum(coalesce(CASE WHEN regexp_full_match(totalAmount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(totalAmount AS DECIMAL(18,4)) END, 0)) AS value
    FROM cur GROUP BY number
)
SELECT basket_size, count(*) AS bills, count(*) / (SELECT count(*) FROM b) AS share, avg(CAST(value AS DOUBLE)) AS avg_value
FROM b GROUP BY basket_size
