"""Data sources: Parquet folders, the source database and the target's REST API."""
