"""Structured Streaming jobs that clean, flag, aggregate and match transactions as they arrive."""
