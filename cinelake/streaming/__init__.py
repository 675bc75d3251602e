"""Structured Streaming forms of the rating trigger, the rating call and request dashboards."""
