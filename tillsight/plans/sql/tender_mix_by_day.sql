SELECT CAST(timezone('{ZONE}', paid_at) AS DATE) AS pay_date,
       coalesce(upper(regexp_replace(tender, '^{WS}+|{WS}+$', '', 'g')), 'UNKNOWN') AS tender,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(24,2)) AS amount, count(*) FILTER (WHERE amount < 0) AS refunds
FROM bill_payments GROUP BY 1, 2
