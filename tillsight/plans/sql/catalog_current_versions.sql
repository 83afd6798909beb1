SELECT product_id, entry_id, sku, code, brand, name, category_text, mrp, changed_at FROM catalog_entries
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, entry_id ASC) = 1
