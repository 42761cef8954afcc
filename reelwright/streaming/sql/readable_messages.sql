SELECT msg_offset, topic, msg_time, if(json_valid(payload), payload, 'null')::JSON AS body
FROM topic_messages
WHERE json_type(body) = 'OBJECT'
