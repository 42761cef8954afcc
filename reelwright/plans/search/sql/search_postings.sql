WITH clicked AS (
    SELECT sid, count(*) AS clicks
    FROM client_log
    WHERE log_type = 'search_click' AND day_p >= DATE '2024-06-24'
    GROUP BY ALL)
SELECT kind, entry_id, content_type, risk, search_key, highlight,
       round(0.4e0 * if(kind = 'partner', 2.5, match_score) + 0.6e0 * coalesce(popularity, 0)
             + 0.001e0 * coalesce(clicks, 0), 9) AS score
FROM search_keys
JOIN search_entries USING (kind, entry_id)
LEFT JOIN daily_popularity p ON p.sid = entry_id AND p.day_p = DATE '2024-06-30'
LEFT JOIN clicked c ON c.sid = entry_id
