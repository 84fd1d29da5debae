"""Logical plans shared across jobs: plant paths, subscribers, target records and logged API calls."""
