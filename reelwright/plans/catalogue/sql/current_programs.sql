SELECT *, coalesce(virtual_sid, sid) AS title_id
FROM programs
WHERE dim_invalid_time IS NULL AND sid IS NOT NULL
QUALIFY program_sk = max(program_sk) OVER (PARTITION BY sid)
