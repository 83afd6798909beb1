SELECT number, line_no, date, billed_by, category, brand, name, saleUnitPrice, quantity, totalAmount, sku, code,
       customerName, customerMobile, exported_at, revenue, band_lo, price_range, day_night
FROM sales
