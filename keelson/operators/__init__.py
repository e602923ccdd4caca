"""DataFrame -> DataFrame building blocks: union by name, dedup and key
numbering, the upsert and its halves, the 24-hour re-delivery rule, and
data-quality checks."""
