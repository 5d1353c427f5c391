"""Business logic, with one package per domain containing its rules, jobs and queries."""
