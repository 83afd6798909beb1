WITH s AS (
    SELECT k.number, g.store_code, k.amt_d,
           timezone(g.time_zone, timezone('UTC', k.d_utc)) AS local_time
    FROM labels k JOIN cashier_roster g ON k.billed_by = g.cashier_id
    WHERE k.brand IS NOT NULL AND k.category IS NOT NULL AND k.name IS NOT NULL
      AND k.price_d IS NOT NULL AND k.label IS NOT NULL AND k.number IS NOT NULL
), b AS (
    SELECT store_code, number, min(local_time) AS t, CAST(coalesce(sum(amt_d), 0) AS DECIMAL(28,4)) AS total
    FROM s GROUP BY store_code, number
), seg AS (
    SELECT *, CASE WHEN hour(t) BETWEEN 9 AND 18 THEN '09AM-07PM'
                   WHEN hour(t) >= 19 OR hour(t) < 6 THEN '07PM-06AM' END AS time_segment
    FROM b
)
SELECT store_code, time_segment, count(*) AS transactions, CAST(sum(total) AS DECIMAL(28,4)) AS total_sales,
       CAST(sum(total) AS DOUBLE) / count(*) AS avg_order_value
FROM seg WHERE time_segment IS NOT NULL GROUP BY store_code, time_segment
