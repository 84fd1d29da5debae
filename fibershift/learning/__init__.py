"""Small models trained on the inventory and API call log. Each is saved as a table and can score without retraining."""
