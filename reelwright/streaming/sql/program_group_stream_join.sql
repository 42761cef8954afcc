WITH timed AS (
    SELECT *, try_strptime(body ->> 'updateTime', '%Y-%m-%d %H:%M:%S') AS update_time FROM readable_messages),
updates AS (
    SELECT msg_offset, entry_id AS sid, update_time
    FROM catalogue_change_stream JOIN timed USING (msg_offset)
    WHERE topic = 'program' AND kind = 'long'),
announcements AS (
    SELECT DISTINCT msg_offset AS group_offset, (body ->> 'virtualSid') AS virtual_sid, update_time AS group_time,
           unnest(json_extract_string(body, '$.contents[*].sid')) AS member
    FROM timed
    WHERE topic = 'virtual' AND virtual_sid IS NOT NULL)
SELECT msg_offset, sid, update_time, group_offset, virtual_sid
FROM updates
LEFT JOIN announcements ON member = sid AND group_time BETWEEN update_time AND update_time + INTERVAL 1 HOUR
