"""DataFrame operators: validation, deduplication, ranking and sequences."""
