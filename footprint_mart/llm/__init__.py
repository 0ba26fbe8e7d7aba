"""Prepare text for training language models: filter, deduplicate, tokenise, pack and shard."""
