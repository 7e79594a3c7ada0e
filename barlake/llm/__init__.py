"""Text corpus preparation for language-model training: cleaning, deduplication, mixing and token output.

Nothing else in the library depends on this package. Operators take DataFrames and read only the columns they
specify. Operators that add columns overwrite any with the same name; those that filter or repeat rows leave all
columns unchanged.
"""
