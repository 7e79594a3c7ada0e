"""Auditing of the text-to-SQL assistant's statement logs, and execution of approved statements."""
