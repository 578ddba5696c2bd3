"""Structured Streaming jobs (landing, windowed counts, alerts, warehouse refresh) and alert rules."""
