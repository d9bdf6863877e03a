"""DataFrame -> DataFrame building blocks: joins, enrichment, dictionaries,
features, balancing, the forest, splits, alerts and upserts."""
