"""Data quality checks for rows that a load would reject, drop or double-count."""
