WITH first_days AS (
    SELECT DISTINCT day_p, uid, sid
    FROM daily_play_scores JOIN devices ON user_id = uid AND open_time::DATE = day_p
    WHERE score >= 0.5 AND day_p BETWEEN DATE '2024-06-28' AND DATE '2024-06-30'),
counted AS (SELECT sid, count(*) AS n_viewers FROM first_days GROUP BY ALL)
SELECT row_number() OVER (ORDER BY n_viewers DESC, sid)::INT AS rank, * FROM counted QUALIFY rank <= 100
