"""Relational building blocks: audit, data quality, versions, sampling and metrics."""
