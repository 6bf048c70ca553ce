"""Table schemas, readers and writers for Parquet and CSV."""
