"""Fraud rule reports, analyst review queues and detection of patterns that the rules miss."""
