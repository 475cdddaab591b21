"""Reusable DataFrame operators: slices, validated sums, pivots, panel joins, completeness."""
