WITH cur AS (
    SELECT * FROM raw_lines WHERE number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY number, line_no ORDER BY exported_at DESC, date DESC NULLS LAST, billed_by DESC NULLS LAST, category DESC NULLS LAST, brand DESC NULLS LAST, name DESC NULLS LAST, saleUnitPrice DESC NULLS LAST, quantity DESC NULLS LAST, totalAmount DESC NULLS LAST, sku DESC NULLS LAST, code DESC NULLS LAST, customerName DESC NULLS LAST, customerMobile DESC NULLS LAST) = 1
), b AS (
    SELECT number, split_part(number, '/', 1) AS store_code,
           CAST(sum(coalesce(CASE WHEN regexp_full_match(totalAmount, '-?[0-9]+(\.[0-9]+)?')
                                  THEN TRY_CAST(totalAmount AS DECIMAL(18,4)) END, 0)) AS DECIMAL(28,4)) AS total
    FROM cur WHERE contains(number, '/') GROUP BY number
), q AS (
    SELECT store_code, quantile_cont(CAST(total AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(total AS DOUBLE), 0.75) AS q3
    FROM b GROUP BY store_code
)
SELECT b.number, b.store_code, b.total, q.q3 + 3 * (q.q3 - q.q1) AS threshold
FROM b JOIN q USING (store_code) WHERE CAST(b.total AS DOUBLE) > q.q3 + 3 * (q.q3 - q.q1)
