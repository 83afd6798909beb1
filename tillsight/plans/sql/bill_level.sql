SELECT number, date, totalAmount, time_segment FROM bills_seg WHERE time_segment IS NOT NULL
