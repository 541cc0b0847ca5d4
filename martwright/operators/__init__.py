"""Reusable DataFrame operators: dedup, ranking, sequences, joins, components."""
