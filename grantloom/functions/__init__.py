"""Column expressions for conditional logic, strings, lenient type conversion and null-aware aggregation."""
