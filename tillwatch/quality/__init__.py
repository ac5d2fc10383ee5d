"""Data quality checks and monitors for incoming data."""
