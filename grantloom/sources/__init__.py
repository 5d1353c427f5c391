"""Readers for input tables, raw deliveries, workbooks and CSV feeds."""
