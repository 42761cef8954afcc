"""Spark data source for web archives (WARC 1.1, ISO 28500).

``records`` implements the file format, ``source`` implements the data source, and ``pages`` archives web pages
with payload deduplication.
"""
