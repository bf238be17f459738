"""Customer analytics on Spark.

Typed staging, per-customer order patterns and scores, lifetime-value tiers,
segments, daily order summaries, web funnel roll-ups, dataset lineage and
freshness reports, plus incremental and streaming refresh of the stored marts.
Every transform is a function from DataFrames to a DataFrame built only from
Spark's built-in column expressions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
