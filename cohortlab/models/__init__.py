"""Model input preparation, scoring, metrics and training on Spark."""
