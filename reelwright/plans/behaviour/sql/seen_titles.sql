WITH watched AS (SELECT uid, title_id, max(optime)::DATE AS last_watched FROM long_scores GROUP BY ALL),
shown AS (
    SELECT uid, coalesce(c.title_id, e.sid) AS title_id, max(day_p) AS last_shown
    FROM daily_exposures e LEFT JOIN current_programs c USING (sid)
    WHERE day_p <= DATE '2024-07-01'
    GROUP BY ALL)
SELECT uid, title_id, last_watched, last_shown,
       coalesce(last_watched >= DATE '2023-09-05' OR last_shown >= DATE '2024-06-25', false) AS blocked
FROM watched FULL JOIN shown USING (uid, title_id)
