WITH plays AS (
    SELECT *, coalesce(json_type(body, '$.base_info') = 'OBJECT', false) AS is_new,
           if(is_new,
              json_extract_string(body, ['$.base_info.user_id', '$.base_info.account_id', '$.video_sid', '$.log_type',
                                         '$.content_type', '$.member_type', '$.parent_sid']),
              json_extract_string(body, ['$.userId', '$.accountId', '$.videoSid', '$.logType',
                                         '$.contentType', '$.videoGoodsType'])) AS f,
           json_extract_string(body, '$.duration') AS sent
    FROM readable_messages
    WHERE topic = 'play')
SELECT msg_offset, msg_time, if(is_new, '4.x', '3.x') AS log_version,
       if(regexp_full_match(f[2], '[1-9][0-9]*'), f[2], f[1]) AS uid, f[1] AS user_id, f[3] AS video_sid,
       f[7] AS parent_sid, f[5] AS content_type, f[6] AS goods, json_extract_string(body, '$.event') AS event,
       if(regexp_full_match(sent, '[+-]?[0-9]+'), try_cast(sent AS INT), NULL) AS duration
FROM plays
WHERE list_count(f[1:5]) = 5 AND f[5] IN ('movie', 'tv', 'zongyi', 'comic', 'kids', 'jilu')
