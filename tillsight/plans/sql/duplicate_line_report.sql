SELECT number, line_no, date, billed_by, category, brand, name, saleUnitPrice, quantity, totalAmount, sku, code,
       customerName, customerMobile, exported_at, count(*) AS copies
FROM pos_lines
GROUP BY ALL HAVING count(*) >= 2
