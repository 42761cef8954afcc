SELECT content_type, uid, string_agg(title_id, ',' ORDER BY optime, title_id) AS line, count(*)::INT AS n_titles
FROM long_scores
WHERE score > 0.5 AND optime < DATE '2024-05-22'
GROUP BY ALL
HAVING count(*) >= 2
