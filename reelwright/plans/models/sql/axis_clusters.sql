SELECT *, (list_position(vector, list_max(vector)) - 1)::INT AS cluster_id FROM title_vectors
