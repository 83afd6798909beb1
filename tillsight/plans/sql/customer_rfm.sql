SELECT customer AS customer_display, max(CAST(date AS DATE)) AS last_date,
       CAST(DATE '2025-10-01' - max(CAST(date AS DATE)) AS INTEGER) AS recency_days,
       count(DISTINCT number) AS bills, count(*) AS lines,
       CAST(coalesce(sum(totalAmount), 0) AS DECIMAL(28,4)) AS spend
FROM customers_all GROUP BY customer
