"""Training sets and sparse features for the ranking models."""
