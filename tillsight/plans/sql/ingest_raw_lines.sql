SELECT * FROM raw_lines
