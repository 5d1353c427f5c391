"""Jobs and queries for the monthly travel extracts."""
