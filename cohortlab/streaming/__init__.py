"""Structured Streaming jobs over arriving hourly log folders."""
