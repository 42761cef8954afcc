WITH pieces AS (
    SELECT replace(device_key, ':', '') AS device,
           unnest(string_split(regexp_replace(regexp_replace(history, '^\[', ''), '\]$', ''), ', ')) AS piece
    FROM panel_history),
entries AS (
    SELECT device, unnest(regexp_extract(piece, '(?s)^''([^|]*)\|(.*)''$', ['genre', 'title']))
    FROM pieces
    WHERE piece LIKE '''%|%'''),
addresses AS (
    SELECT user_id, mac AS device FROM devices WHERE length(mac) = 12
    UNION SELECT user_id, mac_md5 FROM devices WHERE length(mac_md5) = 32)
SELECT DISTINCT user_id, sid
FROM entries JOIN addresses USING (device) JOIN current_programs USING (title)
WHERE status = 1 AND user_id IS NOT NULL AND content_type = CASE
    WHEN genre IN ('documentary', 'science', 'education', 'travel') THEN 'jilu'
    ELSE coalesce(MAP {'film': 'movie', 'series': 'tv', 'variety': 'zongyi', 'animation': 'comic',
                       'children': 'kids', 'sport': 'sports', 'gaming': 'game'}[genre], genre) END
