"""Statistical models for imputing missing data and benchmarking sites."""
