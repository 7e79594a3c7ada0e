"""Jobs that write to the warehouse: setup, loads, corrections and imports."""
