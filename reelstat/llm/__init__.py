"""Training-data preparation for language models: deduplicate, filter, mix, tokenize, shard, archive and search."""
