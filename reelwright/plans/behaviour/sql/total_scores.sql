SELECT uid, coalesce(c.title_id, d.sid) AS title_id, d.content_type, max(optime) AS optime,
       round(sum(if(score_source = 'play', score, score / 2)), 9) AS score
FROM daily_scores d LEFT JOIN current_programs c USING (sid)
WHERE score_source <> 'detail'
GROUP BY ALL
