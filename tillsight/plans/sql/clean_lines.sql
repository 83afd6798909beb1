-- Shared cleaning steps for DuckDB: raw lines with empty text as NULL, the
-- sale time in local time, the category label and the typed measures.
-- {WS} stands for the Unicode white-space class, {CASHIER} and {ZONE} for
-- the parameters.
raw_lines AS (
    SELECT NULLIF(number, '') AS number, NULLIF(line_no, '') AS line_no, NULLIF(date, '') AS date,
           NULLIF(billed_by, '') AS billed_by, NULLIF(category, '') AS category, NULLIF(brand, '') AS brand,
           NULLIF(name, '') AS name, NULLIF(saleUnitPrice, '') AS saleUnitPrice, NULLIF(quantity, '') AS quantity,
           NULLIF(totalAmount, '') AS totalAmount, NULLIF(sku, '') AS sku, NULLIF(code, '') AS code,
           NULLIF(customerName, '') AS customerName, NULLIF(customerMobile, '') AS customerMobile, exported_at
    FROM pos_lines
),
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(Z|[+-](0[0-9]|1[0-4]):[0-5][0-9])?')
             THEN TRY_CAST(regexp_extract(date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 1) || ' '
                           || regexp_extract(date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 2) AS TIMESTAMP)
        END AS d_wall,
        regexp_extract(date, '([+-][0-9]{2}:[0-9]{2})$', 1) AS d_off
    FROM raw_lines
),
utc AS (
    SELECT *,
        d_wall - to_minutes(CASE WHEN d_off = '' OR d_off IS NULL THEN 0
                                 ELSE (CASE WHEN left(d_off, 1) = '-' THEN -1 ELSE 1 END)
                                      * (CAST(substr(d_off, 2, 2) AS INTEGER) * 60 + CAST(substr(d_off, 5, 2) AS INTEGER)) END) AS d_utc
    FROM timed
),
labelled AS (
    SELECT *,
        split_part(lower(regexp_replace(category, '^{WS}+|{WS}+$', '', 'g')), chr(10), 1) AS cat_key,
        CASE WHEN regexp_full_match(saleUnitPrice, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(saleUnitPrice AS DECIMAL(18,4)) END AS price_d,
        CASE WHEN regexp_full_match(quantity, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(quantity AS DECIMAL(18,4)) END AS qty_d,
        CASE WHEN regexp_full_match(totalAmount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(totalAmount AS DECIMAL(18,4)) END AS amt_d
    FROM utc
),
labels AS (
    SELECT *,
        CASE WHEN regexp_matches(cat_key, 'jewel') THEN 'Jewellery'
             WHEN regexp_matches(cat_key, 'bag') THEN 'Bags'
             WHEN regexp_matches(cat_key, 'cosmetic|makeup') THEN 'Cosmetics'
             WHEN regexp_matches(cat_key, 'skin') THEN 'Skincare'
             WHEN regexp_matches(cat_key, 'f&b|food|beverage') THEN 'Beverages'
             WHEN regexp_matches(cat_key, '(?s)live.*menu') THEN 'Live Menu'
             WHEN regexp_matches(cat_key, 'snack') THEN 'Snack Spot'
             WHEN regexp_matches(cat_key, 'frag') THEN 'Fragrances'
             WHEN regexp_matches(cat_key, 'style') THEN 'Style Studio'
             WHEN regexp_matches(cat_key, 'croch') THEN 'Crochet'
             WHEN regexp_matches(cat_key, 'tedd') THEN 'Teddy'
        END AS label
    FROM labelled
),
kept_one AS (
    SELECT * FROM labels
    WHERE billed_by = '{CASHIER}' AND brand IS NOT NULL AND category IS NOT NULL AND name IS NOT NULL
      AND price_d IS NOT NULL AND label IS NOT NULL
),
kept_all AS (
    SELECT * FROM labels
    WHERE billed_by IS NOT NULL AND brand IS NOT NULL AND category IS NOT NULL AND name IS NOT NULL
      AND price_d IS NOT NULL AND label IS NOT NULL
),
sales AS (
    SELECT number, line_no,
        timezone('{ZONE}', timezone('UTC', d_utc)) AS date,
        billed_by, label AS category, brand, name,
        price_d AS saleUnitPrice, qty_d AS quantity, amt_d AS totalAmount,
        regexp_replace(regexp_replace(regexp_replace(coalesce(CASE WHEN (SELECT bool_or(sku IS NOT NULL) FROM kept_one) THEN sku ELSE code END, ''),
            '^{WS}+|{WS}+$', '', 'g'), '\.0$', ''), '^0+', '') AS sku,
        code, customerName, customerMobile, exported_at,
        CAST(price_d AS DECIMAL(37,8)) * CAST(qty_d AS DECIMAL(18,4)) AS revenue,
        CASE WHEN price_d >= 0 THEN CAST(floor(price_d / 50) * 50 AS BIGINT) END AS band_lo,
        CASE WHEN price_d >= 0 THEN '[' || CAST(CAST(floor(price_d / 50) * 50 AS BIGINT) AS VARCHAR) || ', '
                                    || CAST(CAST(floor(price_d / 50) * 50 AS BIGINT) + 50 AS VARCHAR) || ')' END AS price_range,
        CASE WHEN hour(timezone('{ZONE}', timezone('UTC', d_utc))) BETWEEN 9 AND 18 THEN 'DAY'
             WHEN hour(timezone('{ZONE}', timezone('UTC', d_utc))) >= 19 OR hour(timezone('{ZONE}', timezone('UTC', d_utc))) < 6 THEN 'NIGHT'
             ELSE 'OTHER' END AS day_night
    FROM kept_one
),
sales_all AS (
    SELECT number, line_no,
        timezone('{ZONE}', timezone('UTC', d_utc)) AS date,
        billed_by, label AS category, brand, name,
        price_d AS saleUnitPrice, qty_d AS quantity, amt_d AS totalAmount,
        regexp_replace(regexp_replace(regexp_replace(coalesce(CASE WHEN (SELECT bool_or(sku IS NOT NULL) FROM kept_all) THEN sku ELSE code END, ''),
            '^{WS}+|{WS}+$', '', 'g'), '\.0$', ''), '^0+', '') AS sku,
        code, customerName, customerMobile, exported_at,
        CAST(price_d AS DECIMAL(37,8)) * CAST(qty_d AS DECIMAL(18,4)) AS revenue,
        CASE WHEN price_d >= 0 THEN CAST(floor(price_d / 50) * 50 AS BIGINT) END AS band_lo,
        CASE WHEN price_d >= 0 THEN '[' || CAST(CAST(floor(price_d / 50) * 50 AS BIGINT) AS VARCHAR) || ', '
                                    || CAST(CAST(floor(price_d / 50) * 50 AS BIGINT) + 50 AS VARCHAR) || ')' END AS price_range,
        CASE WHEN hour(timezone('{ZONE}', timezone('UTC', d_utc))) BETWEEN 9 AND 18 THEN 'DAY'
             WHEN hour(timezone('{ZONE}', timezone('UTC', d_utc))) >= 19 OR hour(timezone('{ZONE}', timezone('UTC', d_utc))) < 6 THEN 'NIGHT'
             ELSE 'OTHER' END AS day_night
    FROM kept_all
),
customer_lines AS (
    SELECT *,
        CASE WHEN fn IS NOT NULL AND ph IS NOT NULL THEN fn || ' - ' || ph ELSE coalesce(fn, ph) END AS customer_display
    FROM (
        SELECT *,
            NULLIF(NULLIF(lower(regexp_extract(regexp_replace(customerName, '[^A-Za-z\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[A-Za-z]+', 0)), ''), 'nan') AS fn,
            CASE WHEN regexp_replace(customerMobile, '^{WS}+|{WS}+$', '', 'g') IN ('nan', 'None', '') THEN NULL
                 ELSE regexp_replace(customerMobile, '^{WS}+|{WS}+$', '', 'g') END AS ph
        FROM sales
        WHERE category IN ('Skincare', 'Cosmetics')
    )
),
customer_keys AS (
    SELECT category, customer_display, count(*) AS lines,
           CAST(coalesce(sum(totalAmount), 0) AS DECIMAL(28,4)) AS total_value,
           CAST(coalesce(sum(quantity), 0) AS DECIMAL(28,4)) AS total_units
    FROM customer_lines
    WHERE customer_display IS NOT NULL AND customer_display <> 'unknown'
    GROUP BY category, customer_display
),
bill_lines AS (
    SELECT number, min(date) AS date, CAST(coalesce(sum(totalAmount), 0) AS DECIMAL(28,4)) AS totalAmount
    FROM sales WHERE number IS NOT NULL GROUP BY number
),
bills_seg AS (
    SELECT number, date, totalAmount,
        CASE WHEN hour(date) BETWEEN 9 AND 18 THEN '09AM-07PM'
             WHEN hour(date) >= 19 OR hour(date) < 6 THEN '07PM-06AM' END AS time_segment
    FROM bill_lines
),
customers_all AS (
    SELECT *
    FROM (
        SELECT *,
            CASE WHEN fn IS NOT NULL AND ph IS NOT NULL THEN fn || ' - ' || ph ELSE coalesce(fn, ph) END AS customer
        FROM (
            SELECT *,
                NULLIF(NULLIF(lower(regexp_extract(regexp_replace(customerName, '[^A-Za-z\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[A-Za-z]+', 0)), ''), 'nan') AS fn,
                CASE WHEN regexp_replace(customerMobile, '^{WS}+|{WS}+$', '', 'g') IN ('nan', 'None', '') THEN NULL
                     ELSE regexp_replace(customerMobile, '^{WS}+|{WS}+$', '', 'g') END AS ph
            FROM sales_all
        )
    )
    WHERE customer IS NOT NULL AND customer <> 'unknown'
),
daily_all AS (
    SELECT CAST(date AS DATE) AS sale_date, category, count(*) AS lines, count(DISTINCT number) AS bills,
           CAST(coalesce(sum(totalAmount), 0) AS DECIMAL(28,4)) AS total_sales,
           CAST(coalesce(sum(quantity), 0) AS DECIMAL(28,4)) AS units_sold
    FROM sales_all WHERE date IS NOT NULL GROUP BY 1, 2
)
