"""Data quality checks for issues that constraints do not catch: gaps, mismatches and implausible bars."""
