"""Column expressions: CSV fields, lenient casts and sales measures."""
