"""Readers and writers: tables, hourly log folders, databases, result sinks."""
