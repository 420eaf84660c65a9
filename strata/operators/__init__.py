"""Schema-generic DataFrame operators: cleaning, enrichment, metrics, quality and history."""
