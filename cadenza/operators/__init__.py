"""DataFrame-to-DataFrame jobs: linking, enrichment, warehouse, documents,
text index, retrieval, evaluation, ranking and catalogue statistics."""
