SELECT number, line_no, date, billed_by, category, brand, name, saleUnitPrice, quantity, totalAmount, sku, code,
       customerName, customerMobile, exported_at,
       CASE WHEN brand IS NULL THEN 'missing_brand' WHEN category IS NULL THEN 'missing_category'
            WHEN name IS NULL THEN 'missing_name' WHEN price_d IS NULL THEN 'bad_price'
            ELSE 'unknown_category' END AS reason
FROM labels
WHERE billed_by = '{CASHIER}'
  AND NOT (brand IS NOT NULL AND category IS NOT NULL AND name IS NOT NULL AND price_d IS NOT NULL AND label IS NOT NULL)
