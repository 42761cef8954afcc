WITH numbered AS (
    SELECT uid, title_id, optime, least(score, 2) AS label, count(*) OVER (PARTITION BY uid) AS n,
           row_number() OVER (PARTITION BY uid ORDER BY optime, title_id) AS place
    FROM total_scores JOIN viewer_activity USING (uid)
    WHERE content_type = 'movie' AND score >= 0.5)
SELECT uid, title_id, if(place = n, 'test', 'train') AS split, optime, label
FROM numbered
WHERE n BETWEEN 5 AND 499 AND place > n - 51 AND (place < n OR label <= 1)
