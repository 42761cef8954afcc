WITH pairs AS (
    SELECT uid, title_id, split, label
    FROM train_test_split SEMI JOIN viewer_cluster_features USING (uid) SEMI JOIN title_cluster_features USING (title_id)),
entries AS (
    SELECT p.*, cluster_id AS i, val FROM pairs p JOIN viewer_cluster_features USING (uid)
    UNION ALL SELECT p.*, 128 + cluster_id, val FROM pairs p JOIN title_cluster_features USING (title_id)
    UNION ALL SELECT p.*, 256 + cluster_id, sqrt(u.val * m.val)
    FROM pairs p JOIN viewer_cluster_features u USING (uid) JOIN title_cluster_features m USING (title_id, cluster_id))
SELECT uid, title_id, split, label, coalesce(list(i ORDER BY i) FILTER (val <> 0), []) AS indices,
       coalesce(list(val ORDER BY i) FILTER (val <> 0), []) AS vals
FROM entries
GROUP BY ALL
