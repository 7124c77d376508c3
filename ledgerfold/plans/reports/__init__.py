"""Reporting jobs: validation, refresh impact analysis, totals and fast estimates."""
