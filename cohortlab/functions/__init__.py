"""Column expressions, schemas and the event catalog."""
