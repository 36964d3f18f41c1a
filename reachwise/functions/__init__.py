"""functions of reachwise."""
