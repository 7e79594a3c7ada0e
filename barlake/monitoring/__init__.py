"""Monitoring of data deliveries, data drift, forecast errors and user feedback, persisted to metrics tables."""
