"""DataFrame operators: filters, aggregations, ranking, conforming and deduplication."""
