"""Text preprocessing for LLM training: filtering, deduplication, packing and archives."""
