WITH plays AS (
    SELECT DISTINCT day_p, user_id, account_id, play_time, duration, program_sk, episode_program_sk,
           if(account_id > 0, account_id::VARCHAR, user_id) AS uid
    FROM play_log
    WHERE duration > 0 AND end_event <> 'noEnd' AND play_time IS NOT NULL)
SELECT day_p, uid, g.parent_sid AS sid, g.sid AS episode_sid, coalesce(g.episode_index, 0) AS episode_index,
       g.content_type, max(play_time) AS optime,
       round(least(10, sum(least(1, duration / (60e0 * if(g.duration_min > 0, g.duration_min, 90))))), 9) AS score
FROM plays p JOIN programs g ON g.program_sk = coalesce(p.episode_program_sk, p.program_sk)
WHERE uid IS NOT NULL AND g.dim_invalid_time IS NULL AND g.parent_sid IS NOT NULL AND g.content_type IS NOT NULL
  AND g.sid IS NOT NULL AND g.video_type <> 1
GROUP BY ALL
