SELECT time_segment, count(*) AS transactions, CAST(sum(totalAmount) AS DECIMAL(28,4)) AS total_sales,
       CAST(sum(totalAmount) AS DOUBLE) / count(*) AS avg_order_value
FROM bills_seg WHERE time_segment IS NOT NULL GROUP BY time_segment
