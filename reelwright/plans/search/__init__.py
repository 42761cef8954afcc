"""The prefix search index and its suggestions."""
