WITH r AS (
    SELECT billed_by, number, amt_d,
           CAST(timezone('{ZONE}', timezone('UTC', d_utc)) AS DATE) AS sale_date,
           (brand IS NOT NULL AND category IS NOT NULL AND name IS NOT NULL AND price_d IS NOT NULL
            AND label IS NOT NULL) AS kept
    FROM labels WHERE billed_by IS NOT NULL
)
SELECT billed_by, sale_date, count(*) AS received, count(*) FILTER (WHERE kept) AS kept,
       count(DISTINCT number) FILTER (WHERE kept) AS bills,
       CAST(coalesce(sum(amt_d) FILTER (WHERE kept), 0) AS DECIMAL(28,4)) AS total_sales
FROM r WHERE sale_date IS NOT NULL GROUP BY billed_by, sale_date
