"""Text corpus preparation for language-model training: filter, deduplicate, scan, pack, shard."""
