SELECT category, customer_display, lines, total_value, total_units FROM customer_keys
