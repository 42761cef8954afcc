WITH best AS (
    SELECT uid, title_id, optime, score
    FROM total_scores JOIN viewer_activity USING (uid)
    WHERE content_type = 'movie' AND score > 0.5
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY score DESC, title_id) <= 2000)
SELECT uid, title_id, score, row_number() OVER (PARTITION BY uid ORDER BY optime DESC, title_id) AS recency FROM best
