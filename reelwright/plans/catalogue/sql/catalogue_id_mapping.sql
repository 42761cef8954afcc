WITH staging AS (
    SELECT * FROM other_programs WHERE origin = 'staging' QUALIFY row_id = max(row_id) OVER (PARTITION BY sid)),
both_sides AS (
    SELECT 'a' AS side, sid, trim(title, ' ') AS title, trim(content_type, ' ') AS content_type
    FROM current_programs WHERE video_type <> 2
    UNION ALL
    SELECT 'b', sid, trim(title, ' '), trim(program_type, ' ') FROM staging),
kept AS (SELECT * FROM both_sides WHERE length(sid) = 12 AND content_type <> '')
SELECT f.side || '_to_' || t.side AS direction, f.sid AS from_sid, t.sid AS to_sid, f.content_type,
       CASE WHEN f.title = t.title AND f.sid = t.sid THEN 1 WHEN f.title = t.title THEN 2 ELSE 3 END AS match_level
FROM kept f JOIN kept t ON f.content_type = t.content_type AND f.side <> t.side
QUALIFY row_number() OVER (PARTITION BY f.side, f.sid ORDER BY match_level, t.sid) = 1
