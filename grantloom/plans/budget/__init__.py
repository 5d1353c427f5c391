"""The budget matrix, its mechanism-level rollup and the reports built on them."""
