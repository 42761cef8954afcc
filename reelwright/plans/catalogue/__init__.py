"""Catalogue data: current records, titles merged across sources, embeddings and ID mappings."""
