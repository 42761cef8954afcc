SELECT t.*, coalesce(c.title_id, t.sid) AS title_id
FROM program_tags t LEFT JOIN current_programs c USING (sid)
WHERE t.status = 1 AND t.sid IS NOT NULL
