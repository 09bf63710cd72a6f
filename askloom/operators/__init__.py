"""Reusable DataFrame transformations. They depend on column names, but not on paths or table names."""
