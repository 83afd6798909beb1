WITH till AS (
    SELECT ltrim(CASE WHEN suffix(s, '.0') THEN left(s, length(s) - 2) ELSE s END, '0') AS sku, label AS till_label
    FROM (SELECT regexp_replace(coalesce(sku, ''), '^{WS}+|{WS}+$', '', 'g') AS s, label FROM labels)
), cur AS (
    SELECT * FROM catalog_entries
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, entry_id ASC) = 1
), cat AS (
    SELECT product_id,
           ltrim(CASE WHEN suffix(s, '.0') THEN left(s, length(s) - 2) ELSE s END, '0') AS sku,
           CASE WHEN regexp_matches(k, 'jewel') THEN 'Jewellery' WHEN regexp_matches(k, 'bag') THEN 'Bags'
                WHEN regexp_matches(k, 'cosmetic|makeup') THEN 'Cosmetics' WHEN regexp_matches(k, 'skin') THEN 'Skincare'
                WHEN regexp_matches(k, 'f&b|food|beverage') THEN 'Beverages' WHEN regexp_matches(k, '(?s)live.*menu') THEN 'Live Menu'
                WHEN regexp_matches(k, 'snack') THEN 'Snack Spot' WHEN regexp_matches(k, 'frag') THEN 'Fragrances'
                WHEN regexp_matches(k, 'style') THEN 'Style Studio' WHEN regexp_matches(k, 'croch') THEN 'Crochet'
                WHEN regexp_matches(k, 'tedd') THEN 'Teddy' END AS catalog_label
    FROM (SELECT product_id, regexp_replace(coalesce(sku, ''), '^{WS}+|{WS}+$', '', 'g') AS s,
                 split_part(lower(regexp_replace(category_text, '^{WS}+|{WS}+$', '', 'g')), chr(10), 1) AS k
          FROM cur)
)
SELECT c.product_id, t.till_label, c.catalog_label, count(*) AS lines
FROM till t JOIN cat c ON t.sku = c.sku
WHERE t.sku <> '' AND t.till_label IS DISTINCT FROM c.catalog_label
GROUP BY 1, 2, 3
