"""Reading input tables, parsing landed responses and storing result tables."""
