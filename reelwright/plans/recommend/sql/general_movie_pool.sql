WITH movies AS (
    SELECT v.title_id, update_time, release_year, rating
    FROM valid_titles v JOIN current_programs USING (sid)
    WHERE v.content_type = 'movie'),
drawable AS (
    SELECT title_id, 'latestUpdate' AS source, 1 AS turn, 5 AS quota FROM movies WHERE update_time >= DATE '2024-06-30'
    UNION ALL SELECT title_id, 'thisYear', 2, 15 FROM movies WHERE release_year >= 2024
    UNION ALL SELECT title_id, 'highScore', 4, 20 FROM movies WHERE rating > 8 AND NOT isnan(rating)),
hottest AS (
    SELECT m.title_id
    FROM weekly_hot_titles w
    LEFT JOIN current_programs c USING (sid)
    JOIN movies m ON m.title_id = coalesce(c.title_id, w.sid)
    WHERE w.content_type = 'movie'
    GROUP BY ALL
    ORDER BY min(type_rank)
    LIMIT 50),
chosen AS (
    SELECT title_id, source, turn
    FROM drawable
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY md5(source || '|' || title_id)) <= quota
    UNION ALL SELECT title_id, 'hotPlay', 3 FROM hottest)
SELECT title_id, arg_max(source, turn) AS source FROM chosen GROUP BY ALL
