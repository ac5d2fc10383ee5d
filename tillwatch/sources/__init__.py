"""Data sources and sinks: input tables, the CSV landing zone and Parquet folders."""
