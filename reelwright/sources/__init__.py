"""Readers and writers for input tables, versioned datasets, daily tables, keyed tables and serving documents."""
