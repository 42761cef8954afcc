"""Domain-independent DataFrame operators for ranking, lists, nearest neighbours, clustering and scaling."""
