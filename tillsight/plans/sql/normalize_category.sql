SELECT category AS raw_category, any_value(label) AS label, count(*) AS lines
FROM labels WHERE category IS NOT NULL GROUP BY category
