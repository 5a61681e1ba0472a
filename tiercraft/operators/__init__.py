"""Table operators: deduplication, aggregation, joins, quality and upserts."""
