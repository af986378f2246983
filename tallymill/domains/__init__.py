"""One package per business domain.

In each package, the analysis modules define DataFrame transformations, ``jobs`` handles their input and output,
and ``sql`` provides equivalent DuckDB queries that the tests use as a reference.
"""
