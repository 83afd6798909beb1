SELECT r.billed_by, count(*) AS lines, count(DISTINCT r.number) AS bills, any_value(g.cashier_id) AS suggested_id
FROM raw_lines r
LEFT JOIN cashier_roster g ON lower(regexp_replace(r.billed_by, '^{WS}+|{WS}+$', '', 'g')) = g.cashier_id
WHERE r.billed_by IS NULL OR r.billed_by NOT IN (SELECT cashier_id FROM cashier_roster)
GROUP BY r.billed_by
