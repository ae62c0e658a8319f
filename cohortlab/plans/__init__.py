"""End-to-end jobs composed from the operators, with their entry points."""
