WITH named AS (SELECT DISTINCT title_id, tag_name FROM titled_tags WHERE tag_type IN (301, 303) AND tag_name IS NOT NULL)
SELECT uid, string_agg(tag_name, ',' ORDER BY optime, title_id, tag_name) AS line, count(*)::INT AS n_tags
FROM total_scores JOIN named USING (title_id)
WHERE content_type = 'movie' AND score > 0.5 AND optime < DATE '2024-05-22'
GROUP BY ALL
