"""tiercraft: raw, silver and gold layers for automotive open data, built on Spark.

The package lands three public vehicle datasets (safety complaints, alternative
fuel stations, fuel economy ratings) as dated raw landings, cleans each into a
typed, deduplicated silver table, derives gold aggregates, profiles data
quality and upserts the gold tables into keyed serving tables.

Every operator is a plain ``DataFrame -> DataFrame`` function made of built-in
Spark expressions, so Catalyst can prune, push down and code-generate it.
"""

__all__ = ["contracts", "functions", "sources", "operators", "plans", "streaming"]
