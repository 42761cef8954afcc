WITH watched AS (
    SELECT uid, coalesce(c.title_id, e.sid) AS title_id, max(e.episode_index) AS watched_index
    FROM daily_episode_scores e LEFT JOIN current_programs c USING (sid)
    WHERE day_p BETWEEN DATE '2024-06-23' AND DATE '2024-06-30' AND e.episode_index > 0
    GROUP BY ALL),
available AS (
    SELECT coalesce(c.title_id, e.parent_sid) AS title_id, max(e.episode_index) AS newest_index,
           max(e.create_time) AS newest_time
    FROM current_programs e LEFT JOIN current_programs c ON c.sid = e.parent_sid
    WHERE e.video_type = 2 AND e.status = 1 AND e.feature_type = 1
      AND e.episode_index IS NOT NULL AND e.parent_sid IS NOT NULL AND e.create_time IS NOT NULL
    GROUP BY ALL)
SELECT uid, title_id, row_number() OVER (PARTITION BY uid ORDER BY newest_time DESC, title_id)::INT AS rank,
       watched_index, newest_index, newest_time
FROM watched JOIN available USING (title_id)
WHERE newest_index > watched_index
