SELECT category, customer_display, total_value FROM customer_keys
QUALIFY row_number() OVER (PARTITION BY category ORDER BY total_value DESC, customer_display ASC) <= 5
