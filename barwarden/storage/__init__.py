"""Output storage: folders of Parquet or CSV files that are published atomically."""
