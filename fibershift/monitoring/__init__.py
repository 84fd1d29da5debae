"""Reports on previous runs and target health, built from the API call log."""
