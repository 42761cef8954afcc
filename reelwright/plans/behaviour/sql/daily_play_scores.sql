WITH plays AS (
    SELECT DISTINCT day_p, coalesce(account_id::VARCHAR, user_id) AS uid, (account_id IS NULL)::INT AS id_kind,
           play_time, duration, program_sk, episode_program_sk
    FROM play_log
    WHERE play_type = 'positive' AND duration > 0 AND end_event <> 'noEnd' AND play_time IS NOT NULL)
SELECT day_p, uid, id_kind, g.parent_sid AS sid, g.content_type, max(play_time) AS optime,
       round(least(5, sum(least(1, duration / (60e0 * if(g.duration_min > 0, g.duration_min, 90))))), 9) AS score
FROM plays p JOIN programs g ON g.program_sk = coalesce(p.episode_program_sk, p.program_sk)
WHERE uid IS NOT NULL AND g.dim_invalid_time IS NULL AND g.parent_sid IS NOT NULL AND g.content_type IS NOT NULL
GROUP BY ALL
