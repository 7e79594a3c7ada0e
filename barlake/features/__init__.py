"""Per-bar model features, computed without look-ahead."""
