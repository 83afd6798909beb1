SELECT number, line_no, date, billed_by, category, brand, name, saleUnitPrice, quantity, totalAmount, sku, code,
       customerName, customerMobile, exported_at
FROM raw_lines WHERE number IS NOT NULL
-- Of versions exported at the same moment, the greatest by content is kept.
QUALIFY row_number() OVER (PARTITION BY number, line_no ORDER BY exported_at DESC, date DESC NULLS LAST, billed_by DESC NULLS LAST, category DESC NULLS LAST, brand DESC NULLS LAST, name DESC NULLS LAST, saleUnitPrice DESC NULLS LAST, quantity DESC NULLS LAST, totalAmount DESC NULLS LAST, sku DESC NULLS LAST, code DESC NULLS LAST, customerName DESC NULLS LAST, customerMobile DESC NULLS LAST) = 1
