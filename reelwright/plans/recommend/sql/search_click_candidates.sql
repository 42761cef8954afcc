WITH anchors AS (
    SELECT DISTINCT user_id AS uid, v.title_id
    FROM client_log l
    LEFT JOIN current_programs c USING (sid)
    JOIN valid_titles v ON v.title_id = coalesce(c.title_id, l.sid)
    WHERE log_type = 'search_click' AND day_p >= DATE '2024-06-24' AND user_id IS NOT NULL AND v.content_type = 'movie'),
scored AS (SELECT uid, item, 1 / min(rank) AS score FROM anchors JOIN similar_mix USING (title_id) GROUP BY ALL)
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY score DESC, item)::INT AS rank, item AS title_id, score
FROM scored
QUALIFY rank <= 20
