WITH components AS (SELECT content_type, cluster_id, unnest(range(128)) AS axis, unnest(vector) AS x FROM axis_clusters),
means AS (SELECT content_type, cluster_id, axis, avg(x) AS x FROM components GROUP BY ALL),
centres AS (SELECT content_type, cluster_id, list(x ORDER BY axis) AS centroid FROM means GROUP BY ALL)
SELECT content_type, cluster_id, list(title_id ORDER BY title_id) AS members, count(*)::INT AS n_members, centroid
FROM axis_clusters JOIN centres USING (content_type, cluster_id)
GROUP BY ALL
