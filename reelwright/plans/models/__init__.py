"""Latent factors, embeddings, title clusters, viewer groups and ranking models."""
