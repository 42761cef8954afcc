"""Spark recommendation and search jobs for a video service.

``functions`` contains column expressions, ``operators`` domain-independent DataFrame operators,
``kernels`` the matrix routines those operators run inside tasks, ``plans`` the business logic as
DataFrame transformations, ``sources`` all I/O, and ``jobs`` and ``streaming`` the entry points that
tie them together.
"""

__version__ = "0.1.0"
