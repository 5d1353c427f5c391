"""Cross-domain jobs: shared lookups, reconciliations and the full refresh."""
