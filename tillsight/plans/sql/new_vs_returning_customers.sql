WITH d AS (
    SELECT DISTINCT customer, CAST(date AS DATE) AS sale_date FROM customers_all WHERE date IS NOT NULL
), f AS (
    SELECT *, min(sale_date) OVER (PARTITION BY customer) AS first_date FROM d
)
SELECT sale_date, count(*) AS customers, count(*) FILTER (WHERE first_date = sale_date) AS new_customers,
       count(*) - count(*) FILTER (WHERE first_date = sale_date) AS returning
FROM f GROUP BY sale_date
