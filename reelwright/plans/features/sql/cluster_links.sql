WITH movie_clusters AS (SELECT cluster_id, centroid AS v FROM cluster_centroids WHERE content_type = 'movie')
SELECT a.cluster_id, b.cluster_id AS linked,
       round(coalesce(list_dot_product(a.v, b.v) / nullif(
           sqrt(list_dot_product(a.v, a.v) * list_dot_product(b.v, b.v)), 0), 0), 9) AS strength
FROM movie_clusters a JOIN movie_clusters b ON true
WHERE strength >= 0.3
