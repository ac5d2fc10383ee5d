"""Business reporting: totals, trends, account flows and approximate aggregates."""
