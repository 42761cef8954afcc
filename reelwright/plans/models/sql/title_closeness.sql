SELECT title_id, content_type, cluster_id,
       round(coalesce(list_dot_product(vector, centroid) / nullif(
           sqrt(list_dot_product(vector, vector) * list_dot_product(centroid, centroid)), 0), 0), 9) AS closeness
FROM axis_clusters JOIN cluster_centroids USING (content_type, cluster_id)
