"""Column expressions for statements, log records, plans and table definitions."""
