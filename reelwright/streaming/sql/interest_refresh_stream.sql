WITH similar_lists AS (SELECT title_id, list(item ORDER BY rank) AS items FROM similar_mix GROUP BY ALL),
pools AS (SELECT program_type, list(sid ORDER BY sid) AS pool FROM partner_titles GROUP BY ALL),
filled AS (
    SELECT uid, msg_time, msg_offset, items, [x FOR x IN coalesce(pool, []) IF NOT list_contains(items, x)] AS fillers
    FROM play_event_stream e
    LEFT JOIN current_programs c ON c.sid = e.video_sid
    JOIN similar_lists s ON s.title_id = coalesce(c.title_id, e.video_sid)
    LEFT JOIN pools ON program_type = e.content_type),
woven AS (
    SELECT *, flatten(list_transform(items, lambda x, i: if(i % 4 = 0, [x] || fillers[i // 4:i // 4], [x]))) AS whole
    FROM filled)
SELECT uid, 'p:i:' || uid AS doc_key, msg_offset, whole[1:least(len(whole) - 1, 60)] AS ids
FROM woven
WHERE len(whole) - 1 > 10
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY msg_time DESC, msg_offset DESC) = 1
