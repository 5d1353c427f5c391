"""Validation, profiling and archiving of raw file deliveries."""
