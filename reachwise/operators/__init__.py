"""Domain operators."""
