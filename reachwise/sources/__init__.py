"""sources of reachwise."""
