"""Data quality checks that detect problems in the source before it is loaded."""
