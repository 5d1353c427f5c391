"""Spark jobs that reconcile budget, award, plan, subaward and travel records."""

__version__ = "0.1.0"
