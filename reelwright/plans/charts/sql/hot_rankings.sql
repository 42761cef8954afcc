WITH viewings AS (
    SELECT sid, content_type, day_p >= DATE '2024-06-16' AS lately
    FROM daily_play_scores
    WHERE score > 0.5 AND day_p BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'),
scoped AS (
    SELECT 'all' AS scope, 15 AS window_days, sid FROM viewings WHERE lately
    UNION ALL SELECT content_type, 15, sid FROM viewings WHERE lately AND content_type IN ('movie', 'tv')
    UNION ALL SELECT 'vip', 15, sid FROM viewings
    WHERE lately AND sid IN (SELECT sid FROM eligible_programs WHERE supply_type = 'vip' AND risk_flag = 0)
    UNION ALL SELECT content_type, 30, sid FROM viewings
    WHERE content_type IN ('movie', 'tv', 'zongyi', 'comic', 'kids', 'jilu')),
counted AS (SELECT scope, window_days, sid, count(*) AS n_views FROM scoped GROUP BY ALL)
SELECT scope, window_days, row_number() OVER (PARTITION BY scope, window_days ORDER BY n_views DESC, sid)::INT AS rank,
       sid, n_views
FROM counted
QUALIFY rank <= 200
