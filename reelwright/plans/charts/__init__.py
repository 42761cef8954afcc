"""Popularity rankings and the default lists built from them."""
