"""DataFrame transformations: ingestion and cleaning rules, and their supporting utilities."""
