WITH lines AS (
    SELECT timezone('UTC', k.d_utc) AS inst, k.price_d AS price,
           ltrim(CASE WHEN suffix(s, '.0') THEN left(s, length(s) - 2) ELSE s END, '0') AS sku
    FROM (SELECT *, regexp_replace(coalesce(CASE WHEN (SELECT bool_or(sku IS NOT NULL) FROM kept_all) THEN sku ELSE code END, ''),
                                   '^{WS}+|{WS}+$', '', 'g') AS s FROM kept_all) k
    WHERE k.d_utc IS NOT NULL
), skus AS (
    SELECT DISTINCT product_id, ltrim(CASE WHEN suffix(s, '.0') THEN left(s, length(s) - 2) ELSE s END, '0') AS sku
    FROM (SELECT product_id, regexp_replace(coalesce(sku, ''), '^{WS}+|{WS}+$', '', 'g') AS s FROM catalog_entries)
), v AS (
    SELECT product_id, changed_at AS valid_from, list(mrp ORDER BY entry_id)[1] AS mrp FROM catalog_entries GROUP BY 1, 2
), h AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to FROM v
)
SELECT h.product_id, count(*) AS lines, count(*) FILTER (WHERE price < mrp) AS below,
       count(*) FILTER (WHERE price = mrp) AS equal, count(*) FILTER (WHERE price > mrp) AS above,
       avg(CASE WHEN mrp <> 0 THEN CAST(price AS DOUBLE) / CAST(mrp AS DOUBLE) END) AS avg_ratio
FROM lines l JOIN skus s ON l.sku = s.sku AND l.sku <> ''
JOIN h ON h.product_id = s.product_id AND h.valid_from <= l.inst AND (h.valid_to IS NULL OR l.inst < h.valid_to)
WHERE h.mrp IS NOT NULL
GROUP BY h.product_id
