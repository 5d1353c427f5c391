"""Obligation extracts and the award list derived from them."""
