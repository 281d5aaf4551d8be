"""Lazy DataFrame operators: validation, cleaning, joins, metrics, reports, checks."""
