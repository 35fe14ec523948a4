"""Data ingestion, and validation of the constraints that Parquet cannot enforce."""
