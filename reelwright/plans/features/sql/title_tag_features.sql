WITH weighted AS (
    SELECT title_id, tag_id, content_type, max([0.125e0, 1, 0.5, 0.375, 0.25][tag_level + 1]) AS weight
    FROM titled_tags JOIN valid_titles USING (title_id)
    WHERE tag_id IS NOT NULL AND tag_source <> 3 AND tag_level BETWEEN 0 AND 4
    GROUP BY ALL),
common AS (SELECT tag_id FROM weighted GROUP BY ALL ORDER BY count(*) DESC, tag_id LIMIT 50000)
SELECT title_id, tag_id, content_type, dense_rank() OVER (ORDER BY tag_id)::INT AS idx, weight
FROM weighted JOIN common USING (tag_id)
