"""Reference query for the only scan expressible in DuckDB SQL; tests compare the Spark result against it."""

PARTNER_TYPES_WITH_UNITS = """
SELECT t.*, u.ou_type, u.ou_designation
FROM partner_types t
LEFT JOIN reference_tabs u ON u.tab = 'units' AND u.operating_unit IS NOT DISTINCT FROM t.operating_unit
"""
