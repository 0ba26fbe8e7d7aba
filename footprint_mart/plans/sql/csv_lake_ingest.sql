WITH
-- include sources/csv_line_steps
SELECT * EXCLUDE (line_text, reason) FROM csv_rows WHERE reason IS NULL
