"""The ``tillwatch`` command-line interface."""
