"""Tests for the corpus operators. All texts, insults, pages and chat turns are synthetic test data."""
