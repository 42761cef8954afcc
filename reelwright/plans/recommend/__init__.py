"""Personalized candidate generation, blending into served lists, and offline evaluation."""
