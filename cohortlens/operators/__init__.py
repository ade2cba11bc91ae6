"""Reusable DataFrame operators: size-checked joins, cross tables, grids, skew-safe numbering."""
