WITH liked AS (
    SELECT uid, c.content_type, cluster_id, max(score) AS best_score, count(DISTINCT title_id) AS n_watched
    FROM long_scores JOIN axis_clusters c USING (title_id)
    WHERE score > 0.5 AND optime >= DATE '2023-05-28' AND optime < DATE '2024-07-01'
    GROUP BY ALL),
sorted AS (
    SELECT content_type, cluster_id, count(*) AS n, list(best_score ORDER BY best_score DESC) AS scores
    FROM liked
    GROUP BY ALL)
SELECT uid, content_type, cluster_id, best_score, n_watched / n_members AS watched_ratio,
       if(n = 1, best_score, least(1, best_score / scores[least(greatest(2, n - 99 * n // 100 + 1), n - 1)])) AS affinity
FROM liked JOIN sorted USING (content_type, cluster_id) JOIN cluster_centroids USING (content_type, cluster_id)
