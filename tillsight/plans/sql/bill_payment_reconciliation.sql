WITH cur AS (
    SELECT * FROM raw_lines WHERE number IS NOT NULL
    -- Of versions exported at the same moment, the greatest by content is kept.
    QUALIFY row_number() OVER (PARTITION BY number, line_no ORDER BY exported_at DESC, date DESC NULLS LAST, billed_by DESC NULLS LAST, category DESC NULLS LAST, brand DESC NULLS LAST, name DESC NULLS LAST, saleUnitPrice DESC NULLS LAST, quantity DESC NULLS LAST, totalAmount DESC NULLS LAST, sku DESC NULLS LAST, code DESC NULLS LAST, customerName DESC NULLS LAST, customerMobile DESC NULLS LAST) = 1
), billed AS (
    SELECT number, CAST(sum(coalesce(CASE WHEN regexp_full_match(totalAmount, '-?[0-9]+(\.[0-9]+)?')
                                          THEN TRY_CAST(totalAmount AS DECIMAL(18,4)) END, 0)) AS DECIMAL(28,4)) AS billed
    FROM cur GROUP BY number
), paid AS (
    SELECT number, CAST(sum(amount) AS DECIMAL(24,2)) AS paid, count(*) AS payments
    FROM (SELECT DISTINCT number, tender, amount, paid_at, reference FROM bill_payments) GROUP BY number
)
SELECT coalesce(b.number, p.number) AS number, b.billed, p.paid, coalesce(p.payments, 0) AS payments,
       CASE WHEN b.number IS NULL THEN 'orphan' WHEN p.number IS NULL THEN 'unpaid'
            WHEN p.paid = b.billed THEN 'matched' WHEN p.paid < b.billed THEN 'short' ELSE 'over' END AS status
FROM billed b FULL OUTER JOIN paid p ON b.number = p.number
