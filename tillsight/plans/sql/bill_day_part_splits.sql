SELECT number, count(*) AS lines, CAST(count(DISTINCT day_night) AS INTEGER) AS parts,
       coalesce(arg_min(day_night, date) FILTER (WHERE date IS NOT NULL), 'OTHER') AS first_part,
       CAST(coalesce(sum(totalAmount), 0) AS DECIMAL(28,4)) AS total
FROM sales WHERE number IS NOT NULL GROUP BY number HAVING count(DISTINCT day_night) >= 2
