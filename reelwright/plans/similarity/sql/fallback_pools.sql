WITH proposed AS (
    SELECT scope AS content_type, coalesce(c.title_id, h.sid) AS title_id, rank AS place
    FROM hot_rankings h LEFT JOIN current_programs c USING (sid)
    WHERE window_days = 30
    UNION ALL SELECT 'movie', title_id, 1000 FROM editor_picks)
SELECT content_type, title_id AS item, vip, min(place) AS place
FROM proposed JOIN valid_titles USING (content_type, title_id)
GROUP BY ALL
