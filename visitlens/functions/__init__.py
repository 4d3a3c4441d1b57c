"""Column-level functions: JSON cells, calendar fields, measures and text."""
