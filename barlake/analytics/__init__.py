"""Analytical queries over stored bars: lookups, summaries and market-wide metrics."""
