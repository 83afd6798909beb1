SELECT 'raw' AS stage, count(*) AS rows FROM labels
UNION ALL SELECT 'cashier', count(*) FROM labels WHERE billed_by = '{CASHIER}'
UNION ALL SELECT 'required', count(*) FROM labels WHERE billed_by = '{CASHIER}' AND brand IS NOT NULL
    AND category IS NOT NULL AND name IS NOT NULL AND price_d IS NOT NULL
UNION ALL SELECT 'category', count(*) FROM kept_one
