SELECT day_p, log_type AS score_source, coalesce(account_id::VARCHAR, user_id) AS uid,
       (account_id IS NULL)::INT AS id_kind, sid, content_type, max(log_time) AS optime, 1e0 AS score
FROM client_log JOIN current_programs USING (sid)
WHERE log_time IS NOT NULL AND content_type IS NOT NULL AND uid IS NOT NULL
  AND (log_type = 'detail' OR (log_type = 'collect' AND collect_class = 'video' AND user_id IS NOT NULL AND status = 1))
GROUP BY ALL
