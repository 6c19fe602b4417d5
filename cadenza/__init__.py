"""cadenza: a Spark-native music catalogue warehouse and search engine.

The package turns raw catalogue tables (songs, artists, album reviews, logged
release-date lookups, queries, judgments and assistant requests) into a linked
warehouse, a field-weighted text index, ranked search results, evaluation
metrics and a learned re-ranker. Every job is a plain function from
DataFrames to DataFrames, so Catalyst plans, prunes and pushes down the work.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
