"""LLM training data preparation: filtering, deduplication, tokenization and sequence packing."""
