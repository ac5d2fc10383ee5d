"""Tillwatch: land, clean, flag, warehouse and analyse bank transactions with Apache Spark."""

__version__ = "0.1.0"
