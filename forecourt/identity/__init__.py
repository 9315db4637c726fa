"""Identity resolution: placeholders for unknown ids, deduplication and record linkage."""
