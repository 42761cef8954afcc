SELECT sid, title, program_type
FROM other_programs
WHERE origin = 'partner' AND status = 1 AND sid IS NOT NULL AND title IS NOT NULL AND program_type IN ('movie', 'tv', 'zongyi', 'comic', 'kids', 'jilu')
QUALIFY row_id = max(row_id) OVER (PARTITION BY sid)
