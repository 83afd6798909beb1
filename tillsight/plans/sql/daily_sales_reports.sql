WITH focus AS (SELECT count(*) > 0 AS present FROM sales WHERE category IN ('Skincare', 'Cosmetics'))
SELECT 'RunMetadata' AS tab, '2025-10-01 00:30:00' AS run_at, CAST(NULL AS BIGINT) AS rows, CAST(NULL AS INTEGER) AS cols
UNION ALL SELECT 'Product_PriceRange', '2025-10-01 00:30:00', count(DISTINCT (category, brand, name)), 6 FROM sales
UNION ALL SELECT 'Category_PriceRange', '2025-10-01 00:30:00', count(DISTINCT (category, band_lo)), 5 FROM sales WHERE band_lo IS NOT NULL
UNION ALL SELECT 'Brand_PriceRange', '2025-10-01 00:30:00', count(DISTINCT (category, brand, band_lo)), 6 FROM sales WHERE band_lo IS NOT NULL
UNION ALL SELECT 'Cat_DayNight_PriceRange', '2025-10-01 00:30:00', count(DISTINCT (category, band_lo)), 8 FROM sales
    WHERE band_lo IS NOT NULL AND day_night IN ('DAY', 'NIGHT')
UNION ALL SELECT 'Brand_DayNight_PriceRange', '2025-10-01 00:30:00', count(DISTINCT (category, brand, band_lo)), 9 FROM sales
    WHERE band_lo IS NOT NULL AND day_night IN ('DAY', 'NIGHT')
UNION ALL SELECT 'Top5_' || c || '_' || m, '2025-10-01 00:30:00', least(5, (SELECT count(*) FROM customer_keys WHERE category = c)), 3
    FROM (VALUES ('Skincare'), ('Cosmetics')) t(c), (VALUES ('Value'), ('Volume')) u(m) WHERE (SELECT present FROM focus)
UNION ALL SELECT 'Time_Analysis_Summary', '2025-10-01 00:30:00', count(DISTINCT time_segment), 4 FROM bills_seg
UNION ALL SELECT 'Time_Analysis_Bill_Level', '2025-10-01 00:30:00', count(*), 4 FROM bills_seg WHERE time_segment IS NOT NULL
UNION ALL SELECT 'Cosmetics_PriceBands', '2025-10-01 00:30:00', count(DISTINCT (category, floor(saleUnitPrice / 100))), 5
    FROM sales WHERE category IN ('Skincare', 'Cosmetics') AND saleUnitPrice >= 0 HAVING (SELECT present FROM focus)
