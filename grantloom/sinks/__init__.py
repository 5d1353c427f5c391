"""Sinks for tables, dated snapshots, logs and archives."""
