SELECT uid, coalesce(c.title_id, d.sid) AS title_id, d.content_type, max(optime) AS optime,
       round(sum(score), 9) AS score
FROM daily_play_scores d LEFT JOIN current_programs c USING (sid)
WHERE d.content_type IN ('movie', 'tv', 'zongyi', 'comic', 'kids', 'jilu')
GROUP BY ALL
