SELECT category, customer_display, total_units FROM customer_keys
QUALIFY row_number() OVER (PARTITION BY category ORDER BY total_units DESC, customer_display ASC) <= 5
