WITH m AS (
    SELECT DISTINCT customer, CAST(date_trunc('month', date) AS DATE) AS month FROM customers_all WHERE date IS NOT NULL
), c AS (
    SELECT *, min(month) OVER (PARTITION BY customer) AS cohort_month FROM m
), k AS (
    SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS customers
    FROM c GROUP BY 1, 2
)
SELECT cohort_month, months_since, customers,
       CAST(customers AS DOUBLE) / max(CASE WHEN months_since = 0 THEN customers END) OVER (PARTITION BY cohort_month) AS retention
FROM k
