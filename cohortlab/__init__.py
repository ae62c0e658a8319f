"""cohortlab: game event-log analytics on Spark.

Reads hourly event logs and user tables, builds per-account activity
features, labels new-account retention and first purchases, compares buyers
with non-buyers, and trains, saves and applies classifiers for both
outcomes. Every step is a DataFrame job; see the README for the map.
"""

__all__ = ["functions", "sources", "operators", "plans", "models", "streaming"]
