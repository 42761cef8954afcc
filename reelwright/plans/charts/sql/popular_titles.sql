WITH offered AS (
    SELECT 'hot' AS list_name, sid, title_id FROM eligible_programs
    UNION ALL SELECT 'vip', sid, title_id FROM eligible_programs WHERE supply_type = 'vip'),
best AS (
    SELECT list_name, title_id, day_p, max(popularity) AS score
    FROM offered JOIN daily_popularity USING (sid)
    WHERE day_p IN (DATE '2024-06-29', DATE '2024-06-30')
    GROUP BY ALL),
newest AS (SELECT * FROM best QUALIFY day_p = max(day_p) OVER (PARTITION BY list_name))
SELECT list_name, content_type,
       row_number() OVER (PARTITION BY list_name, content_type ORDER BY score DESC, title_id)::INT AS rank,
       title_id, score, day_p AS score_day
FROM newest JOIN valid_titles USING (title_id)
QUALIFY rank <= if(list_name = 'hot', 150, 300)
