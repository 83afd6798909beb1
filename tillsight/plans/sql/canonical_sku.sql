SELECT raw_sku, regexp_replace(regexp_replace(regexp_replace(coalesce(raw_sku, ''), '^{WS}+|{WS}+$', '', 'g'), '\.0$', ''), '^0+', '') AS sku,
       count(*) AS lines
FROM (SELECT CASE WHEN (SELECT bool_or(sku IS NOT NULL) FROM kept_one) THEN sku ELSE code END AS raw_sku FROM kept_one)
GROUP BY raw_sku
