WITH s AS (
    SELECT g.store_code, k.number, k.amt_d, CAST(timezone(g.time_zone, timezone('UTC', k.d_utc)) AS DATE) AS sale_date
    FROM labels k JOIN cashier_roster g ON k.billed_by = g.cashier_id
    WHERE k.brand IS NOT NULL AND k.category IS NOT NULL AND k.name IS NOT NULL
      AND k.price_d IS NOT NULL AND k.label IS NOT NULL AND k.d_utc IS NOT NULL
)
SELECT store_code, sale_date, count(*) AS lines, count(DISTINCT number) AS bills,
       CAST(coalesce(sum(amt_d), 0) AS DECIMAL(28,4)) AS total_sales,
       CASE WHEN count(DISTINCT number) > 0
            THEN CAST(coalesce(sum(amt_d), 0) AS DOUBLE) / count(DISTINCT number) END AS avg_bill_value
FROM s GROUP BY store_code, sale_date
