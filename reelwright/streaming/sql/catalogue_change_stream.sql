WITH members AS (
    SELECT msg_offset, msg_time, unnest(json_extract(body, '$.contents[*]')) AS element,
           generate_subscripts(json_extract(body, '$.contents[*]'), 1) - 1 AS pos
    FROM readable_messages
    WHERE topic = 'virtual'),
sent AS (
    SELECT msg_offset, 0 AS pos, msg_time, topic,
           json_extract_string(body, ['$.sid', '$.title', '$.status', '$.contentType', '$.riskFlag']) AS f
    FROM readable_messages
    WHERE topic = 'program' AND try_strptime(body ->> 'updateTime', '%Y-%m-%d %H:%M:%S') IS NOT NULL
    UNION ALL
    SELECT msg_offset, pos, msg_time, 'virtual',
           json_extract_string(element, ['$.sid', '$.title', '$.status', '$.contentType']) || ['0']
    FROM members
    UNION ALL
    SELECT msg_offset, 0, msg_time, topic, CASE topic
        WHEN 'subject' THEN json_extract_string(body, ['$.code', '$.title', '$.status']) || [topic, '0']
        WHEN 'person' THEN json_extract_string(body, ['$.sid', '$.name', '$.status']) || [topic, '0']
        WHEN 'partner' THEN json_extract_string(body, ['$.sid', '$.title', '$.releaseStatus', '$.programType']) || ['2'] END
    FROM readable_messages),
typed AS (SELECT *, f[4] IN ('movie', 'tv', 'zongyi', 'comic', 'kids', 'jilu') AS is_long FROM sent)
SELECT msg_offset, pos::INT AS pos, msg_time,
       CASE WHEN topic = 'virtual' OR (topic = 'program' AND is_long) THEN 'long'
            WHEN topic = 'program' AND f[4] IN ('hot', 'game', 'sports', 'mv') THEN 'clip'
            WHEN topic IN ('subject', 'person') OR (topic = 'partner' AND is_long) THEN topic END AS kind,
       f[1] AS entry_id, f[4] AS content_type, f[2] AS title, try_cast(f[5] AS INT) AS risk,
       if(try_cast(f[3] AS INT) = 1, 'add', 'delete') AS action
FROM typed
WHERE kind IS NOT NULL AND list_count(f) = 5 AND risk IS NOT NULL AND try_cast(f[3] AS INT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND regexp_full_match(f[5], '[+-]?[0-9]+')
