"""Data quality checks and audits for the raw feed, the models and the status history."""
