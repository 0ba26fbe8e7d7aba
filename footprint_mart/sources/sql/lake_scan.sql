-- include sources/csv_scan
