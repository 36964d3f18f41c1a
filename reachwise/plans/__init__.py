"""plans of reachwise."""
