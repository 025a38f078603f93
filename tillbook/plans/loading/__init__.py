"""Data ingestion and export: CSV files, databases and incremental loads."""
