SELECT *
FROM current_programs
WHERE status = 1 AND feature_type = 1 AND title IS NOT NULL
  AND ((content_type = 'movie' AND video_type = 0)
    OR (content_type IN ('tv', 'zongyi', 'comic', 'jilu') AND video_type = 1)
    OR (content_type = 'kids' AND video_type = 1 AND episode_count > 0))
