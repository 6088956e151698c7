"""Data sources and sinks: CSV, Parquet datasets, stored tables and synthetic data."""
