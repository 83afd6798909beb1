SELECT category, count(*) AS lines,
       count(*) FILTER (WHERE quantity < 0 OR totalAmount < 0) AS return_lines,
       CAST(-coalesce(sum(quantity) FILTER (WHERE quantity < 0), 0) AS DECIMAL(28,4)) AS returned_units,
       CAST(-coalesce(sum(totalAmount) FILTER (WHERE totalAmount < 0), 0) AS DECIMAL(28,4)) AS refunded,
       CAST(coalesce(sum(totalAmount) FILTER (WHERE totalAmount > 0), 0) AS DECIMAL(28,4)) AS gross_sales,
       CASE WHEN coalesce(sum(totalAmount) FILTER (WHERE totalAmount > 0), 0) <> 0
            THEN CAST(-coalesce(sum(totalAmount) FILTER (WHERE totalAmount < 0), 0) AS DOUBLE)
                 / CAST(sum(totalAmount) FILTER (WHERE totalAmount > 0) AS DOUBLE) END AS return_rate
FROM sales_all GROUP BY category
