WITH v AS (
    SELECT product_id, changed_at AS valid_from, list(mrp ORDER BY entry_id)[1] AS mrp, min(entry_id) AS entry_id
    FROM catalog_entries GROUP BY product_id, changed_at
)
SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to, mrp, entry_id
FROM v
