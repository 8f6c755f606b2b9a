"""Storage for job outputs: plain Parquet zones, CSV exports and atomically committed tables."""
