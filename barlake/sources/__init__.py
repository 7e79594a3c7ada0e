"""Data sources and sinks: input tables, provider downloads, the warehouse and scratch storage."""
