"""Storage for intermediate results, tables and models."""
