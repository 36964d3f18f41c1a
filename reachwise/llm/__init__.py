"""Preparing training text for language models: filtering, deduplication, mixing, sharding."""
