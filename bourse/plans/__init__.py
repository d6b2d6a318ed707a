"""Composed jobs: loads, rebuilds, reports and histories, plus the query catalog."""
