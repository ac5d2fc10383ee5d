"""Star schema table definitions, transformations, and load and merge logic."""
