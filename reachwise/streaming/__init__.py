"""streaming of reachwise."""
