SELECT user_id AS uid, max(dangerous_level) AS level
FROM devices
WHERE dim_invalid_time IS NULL AND dangerous_level > 0
GROUP BY ALL
