"""Reusable DataFrame operators: filters, joins, aggregates, numbering, ranking, components."""
