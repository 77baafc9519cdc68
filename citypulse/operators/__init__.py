"""Spark DataFrame operators: validation, joins, enrichment, alerts, rollups, reports."""
