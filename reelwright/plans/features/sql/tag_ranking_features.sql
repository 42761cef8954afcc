WITH viewers AS (SELECT uid, idx, val FROM viewer_tag_profiles WHERE profile = 'train'),
pairs AS (
    SELECT uid, title_id, split, label, (SELECT max(idx) + 1 FROM title_tag_features) AS n
    FROM train_test_split SEMI JOIN viewers USING (uid) SEMI JOIN title_tag_features USING (title_id)),
entries AS (
    SELECT p.*, idx AS i, val FROM pairs p JOIN viewers USING (uid)
    UNION ALL SELECT p.*, n + idx, weight FROM pairs p JOIN title_tag_features USING (title_id)
    UNION ALL SELECT p.*, 2 * n + idx, sqrt(val * weight)
    FROM pairs p JOIN viewers USING (uid) JOIN title_tag_features USING (title_id, idx))
SELECT uid, title_id, split, label, 3 * n AS n_dims, list(i ORDER BY i) AS indices, list(val ORDER BY i) AS vals
FROM entries
WHERE val <> 0
GROUP BY ALL
