"""Batch jobs that move transactions between storage layers and resume after interruption."""
