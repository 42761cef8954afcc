"""Business logic, implemented as DataFrame transformations.

These functions are independent of data sources and sinks, and always take the run day and seed as
arguments. Each package's ``sql`` folder contains equivalent DuckDB queries used by the tests.
"""
