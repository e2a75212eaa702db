"""Reusable DataFrame operators: keys, lookups, counts, data-quality checks,
top-k, graph iterations, pair counting and spatial neighbours."""
